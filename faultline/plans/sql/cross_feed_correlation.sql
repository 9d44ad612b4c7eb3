-- Alarm signals with the probe-down signals at their site within five minutes.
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
signals AS (
  SELECT feed, r.rule, site, entity, event_id, event_time FROM unified,
  (VALUES ('zabbix', 'icmp_unavailable'), ('zabbix', 'proxy_port_unavailable'), ('zabbix', 'internet_target_unreachable'),
          ('tci', 'icmp_unavailable'), ('tci', 'compute_agent'), ('nqa', 'probe_down')) r(rfeed, rule)
  WHERE r.rfeed = unified.feed AND CASE
    WHEN r.rfeed = 'nqa' THEN value = 0 AND metrictype IN ('CPENqaProbe', 'FOSNqaProbe')
    WHEN zabbix_action IS DISTINCT FROM 'create' THEN false
    WHEN r.rfeed = 'zabbix' AND r.rule = 'icmp_unavailable' THEN contains(trigger_name, 'Unavailable by ICMPping')
    WHEN r.rfeed = 'zabbix' AND r.rule = 'proxy_port_unavailable' THEN trigger_name = 'Unavailable by ZabbixProxyPortCheck'
    WHEN r.rfeed = 'zabbix' THEN starts_with(trigger_name, 'Internet NQA Target not reachable from')
    WHEN r.rule = 'icmp_unavailable' THEN trigger_name = 'is Unavailable by ICMPping'
    ELSE starts_with(trigger_name, 'Zabbix agent on') AND contains(substr(trigger_name, 16), 'compute')
  END
),
a AS (SELECT * FROM signals WHERE feed IN ('zabbix', 'tci') AND site IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT * FROM signals WHERE rule = 'probe_down' AND site IS NOT NULL AND event_time IS NOT NULL),
n AS (SELECT a.feed, a.rule, a.event_id, a.entity, a.site, a.event_time AS alarm_time,
             (SELECT count(*) FROM p WHERE p.site = a.site AND abs(epoch(p.event_time) - epoch(a.event_time)) <= 300) AS probe_downs,
             (SELECT count(DISTINCT p.entity) FROM p WHERE p.site = a.site AND abs(epoch(p.event_time) - epoch(a.event_time)) <= 300) AS probe_paths,
             (SELECT min(p.event_time) FROM p WHERE p.site = a.site AND abs(epoch(p.event_time) - epoch(a.event_time)) <= 300) AS first_down
      FROM a)
SELECT * FROM n WHERE probe_downs > 0
