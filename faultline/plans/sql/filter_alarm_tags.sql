-- Alarms carrying a relevant tag pair, with the pairs they carry.
WITH t AS (SELECT 'zabbix' AS feed, event_id, zabbix_action, host_name, trigger_name, event_tags AS tags FROM zabbix_events
  UNION ALL SELECT 'tci', event_id, zabbix_action, host_name, trigger_name, CASE WHEN event_tags IS NULL THEN NULL ELSE map_from_entries(list_filter(event_tags, lambda x, i: x.tag IS NOT NULL AND NOT list_contains(list_transform(event_tags[i + 1:], lambda y: y.tag), x.tag))) END FROM tci_events),
m AS (SELECT *, list_sort(list_filter([
    CASE WHEN tags['TRIGGER'] = 'NodeDown' THEN 'TRIGGER:NodeDown' END,
    CASE WHEN tags['VNF-Type'] = 'hevpe' THEN 'VNF-Type:hevpe' END,
    CASE WHEN tags['VNF-Type'] = 'vfw-mgmt' THEN 'VNF-Type:vfw-mgmt' END], lambda x: x IS NOT NULL)) AS matched FROM t)
SELECT * FROM m WHERE len(matched) > 0
