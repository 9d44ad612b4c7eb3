-- Distinct alarm rows carrying an update, with the update's parsed time.
SELECT 'zabbix' AS feed, event_id, host_name, CASE WHEN regexp_full_match(event_update_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(event_update_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(event_update_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(event_update_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(event_update_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(event_update_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(event_update_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END AS update_time,
       event_update_action AS update_action, event_update_message AS update_message
FROM (SELECT DISTINCT * FROM zabbix_events WHERE event_update_action IS NOT NULL AND event_update_action <> '')
UNION ALL SELECT 'tci', event_id, host_name, CASE WHEN regexp_full_match(event_update_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(event_update_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(event_update_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(event_update_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(event_update_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(event_update_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(event_update_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END, event_update_action, event_update_message
FROM (SELECT DISTINCT * FROM tci_events WHERE event_update_action IS NOT NULL AND event_update_action <> '')
