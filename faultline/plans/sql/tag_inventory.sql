-- Every tag pair used by alarms, with its row and problem counts.
WITH t AS (SELECT 'zabbix' AS feed, event_id, event_tags AS tags FROM zabbix_events
  UNION ALL SELECT 'tci', event_id, CASE WHEN event_tags IS NULL THEN NULL ELSE map_from_entries(list_filter(event_tags, lambda x, i: x.tag IS NOT NULL AND NOT list_contains(list_transform(event_tags[i + 1:], lambda y: y.tag), x.tag))) END FROM tci_events),
e AS (SELECT feed, event_id, UNNEST(map_entries(tags)) AS kv FROM t)
SELECT feed, kv.key AS tag, kv.value AS value, count(*) AS rows, count(DISTINCT event_id) AS events FROM e GROUP BY ALL
