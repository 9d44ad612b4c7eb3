-- Alarm creates per feed, site and UTC day, split by maintenance.
WITH alarms AS (
  SELECT 'zabbix' AS feed, event_id, host_name, zabbix_action, zabbix_site, trigger_id, trigger_name, event_nseverity, host_in_maintenance, CASE WHEN regexp_full_match(action_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(action_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(action_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(action_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(action_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(action_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(action_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END AS event_time FROM zabbix_events
  UNION ALL
  SELECT 'tci' AS feed, event_id, host_name, zabbix_action, zabbix_site, trigger_id, trigger_name, event_nseverity, host_in_maintenance, CASE WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(event_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(event_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(event_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(event_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(event_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(event_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END AS event_time FROM tci_events
)
SELECT feed, zabbix_site AS site, CAST(event_time AS DATE) AS day, count(*) AS creates,
       count(*) FILTER (WHERE host_in_maintenance) AS in_maintenance,
       count(*) FILTER (WHERE host_in_maintenance IS NULL) AS maintenance_unknown
FROM alarms WHERE zabbix_action = 'create' GROUP BY ALL
