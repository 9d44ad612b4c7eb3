-- Per host: problems closed, mean and longest recovery, problems still open.
WITH alarms AS (
  SELECT 'zabbix' AS feed, event_id, host_name, zabbix_action, zabbix_site, trigger_id, trigger_name, event_nseverity, host_in_maintenance, CASE WHEN regexp_full_match(action_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(action_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(action_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(action_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(action_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(action_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(action_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END AS event_time FROM zabbix_events
  UNION ALL
  SELECT 'tci' AS feed, event_id, host_name, zabbix_action, zabbix_site, trigger_id, trigger_name, event_nseverity, host_in_maintenance, CASE WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(event_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(event_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(event_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(event_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(event_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(event_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END AS event_time FROM tci_events
),
opened AS (
  SELECT feed, event_id, min(event_time) AS opened, min(host_name) AS host_name
  FROM alarms WHERE event_id IS NOT NULL AND zabbix_action = 'create'
  GROUP BY feed, event_id HAVING min(event_time) IS NOT NULL
),
lifecycles AS (
  SELECT o.feed, o.event_id, o.host_name, o.opened,
         (SELECT min(a.event_time) FROM alarms a WHERE a.feed = o.feed AND a.event_id = o.event_id
            AND a.zabbix_action = 'close' AND a.event_time >= o.opened) AS closed
  FROM opened o
),
d AS (SELECT *, CAST(floor(epoch(closed) - epoch(opened)) AS BIGINT) AS duration_s FROM lifecycles)
SELECT feed, host_name, count(closed) AS closed_count, avg(duration_s) AS mean_duration_s, max(duration_s) AS max_duration_s,
       count(*) FILTER (WHERE closed IS NULL) AS open_count
FROM d WHERE host_name IS NOT NULL GROUP BY feed, host_name
