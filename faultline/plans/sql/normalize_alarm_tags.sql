-- Both alarm feeds' tags as one map; for array tags the last entry of a name wins.
SELECT 'zabbix' AS feed, event_id, zabbix_action, event_tags AS tags FROM zabbix_events
UNION ALL SELECT 'tci', event_id, zabbix_action, CASE WHEN event_tags IS NULL THEN NULL ELSE map_from_entries(list_filter(event_tags, lambda x, i: x.tag IS NOT NULL AND NOT list_contains(list_transform(event_tags[i + 1:], lambda y: y.tag), x.tag))) END FROM tci_events
