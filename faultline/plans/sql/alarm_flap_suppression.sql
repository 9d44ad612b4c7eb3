-- One signal per rule for each burst of an alarm's creates and closes at most an hour apart.
WITH unified AS (
  SELECT 'zabbix' AS feed, CASE WHEN regexp_full_match(action_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(action_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(action_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(action_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(action_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(action_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(action_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END AS event_time, zabbix_site AS site, host_name AS entity,
         event_id, trigger_id, trigger_name, zabbix_action, event_nseverity, host_in_maintenance,
         CAST(NULL AS VARCHAR) AS metrictype, CAST(NULL AS BIGINT) AS value FROM zabbix_events
  UNION ALL
  SELECT 'tci', CASE WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(event_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(event_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(event_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(event_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(event_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(event_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END, zabbix_site, host_name, event_id, trigger_id, trigger_name, zabbix_action,
         event_nseverity, host_in_maintenance, NULL, NULL FROM tci_events
  UNION ALL
  SELECT 'nqa', epoch_ms("timestamp"), dc, tenantId || '/' || vrf || '/' || source_ip || '/' || destination_ip,
         NULL, NULL, NULL, NULL, NULL, NULL, metrictype, value FROM nqa_raw
),
a AS (SELECT row_number() OVER () AS id, *, entity IS NOT NULL AND trigger_id IS NOT NULL AND event_time IS NOT NULL AS known
      FROM unified WHERE feed <> 'nqa' AND zabbix_action IN ('create', 'close')),
g AS (SELECT *, CASE WHEN NOT known THEN id ELSE 0 END AS own,
        lag(event_time) OVER (PARTITION BY feed, entity, trigger_id, known ORDER BY event_time) AS previous FROM a),
s AS (SELECT *, sum(CASE WHEN previous IS NULL OR event_time > previous + INTERVAL 3600 SECOND THEN 1 ELSE 0 END)
        OVER (PARTITION BY feed, entity, trigger_id, own ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS burst FROM g),
e AS (SELECT *, max(event_time) OVER (PARTITION BY feed, entity, trigger_id, own, burst) AS burst_end FROM s),
m AS (SELECT e.*, r.rule, min(event_time) OVER (PARTITION BY feed, entity, trigger_id, own, burst, r.rule) AS signal_time
  FROM e, (VALUES ('zabbix', 'icmp_unavailable'), ('zabbix', 'proxy_port_unavailable'), ('zabbix', 'internet_target_unreachable'),
          ('tci', 'icmp_unavailable'), ('tci', 'compute_agent')) r(rfeed, rule)
  WHERE r.rfeed = e.feed AND CASE
    WHEN r.rfeed = 'nqa' THEN value = 0 AND metrictype IN ('CPENqaProbe', 'FOSNqaProbe')
    WHEN zabbix_action IS DISTINCT FROM 'create' THEN false
    WHEN r.rfeed = 'zabbix' AND r.rule = 'icmp_unavailable' THEN contains(trigger_name, 'Unavailable by ICMPping')
    WHEN r.rfeed = 'zabbix' AND r.rule = 'proxy_port_unavailable' THEN trigger_name = 'Unavailable by ZabbixProxyPortCheck'
    WHEN r.rfeed = 'zabbix' THEN starts_with(trigger_name, 'Internet NQA Target not reachable from')
    WHEN r.rule = 'icmp_unavailable' THEN trigger_name = 'is Unavailable by ICMPping'
    ELSE starts_with(trigger_name, 'Zabbix agent on') AND contains(substr(trigger_name, 16), 'compute')
  END)
SELECT feed, rule, entity AS host_name, trigger_id,
       min(site) FILTER (event_time IS NOT DISTINCT FROM signal_time) AS site, signal_time, burst_end, count(*) AS signals
FROM m GROUP BY feed, rule, entity, trigger_id, own, burst, signal_time, burst_end
