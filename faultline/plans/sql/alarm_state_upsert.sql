-- Current state of each alarm problem from its counted actions.
WITH rows AS (
  SELECT 'zabbix' AS feed, event_id, zabbix_action AS action, CASE WHEN regexp_full_match(action_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(action_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(action_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(action_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(action_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(action_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(action_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END AS event_time,
         md5(CAST(z AS VARCHAR)) AS h FROM zabbix_events z
  UNION ALL SELECT 'tci', event_id, zabbix_action, CASE WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(event_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(event_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(event_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(event_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(event_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(event_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END, md5(CAST(c AS VARCHAR)) FROM tci_events c),
counted AS (SELECT *, CASE action WHEN 'create' THEN 1 WHEN 'update' THEN 2 WHEN 'close' THEN 3 END AS r FROM rows
  WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND action IN ('create', 'update', 'close'))
SELECT feed, event_id, arg_max(action, (event_time, r)) AS state, max(event_time) AS state_time,
       min(event_time) AS first_seen, count(DISTINCT h) AS distinct_rows FROM counted GROUP BY feed, event_id
