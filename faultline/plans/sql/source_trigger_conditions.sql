-- Signals meeting every relevant-field condition of their feed at once.
WITH unified AS (
  SELECT 'zabbix' AS feed, CASE WHEN regexp_full_match(action_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(action_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(action_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(action_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(action_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(action_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(action_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END AS event_time, zabbix_site AS site, host_name AS entity,
         event_id, trigger_id, trigger_name, zabbix_action, event_nseverity, host_in_maintenance, event_tags AS tags,
         CAST(NULL AS VARCHAR) AS metrictype, CAST(NULL AS BIGINT) AS value FROM zabbix_events
  UNION ALL
  SELECT 'tci', CASE WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(event_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(event_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(event_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(event_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(event_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(event_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END, zabbix_site, host_name, event_id, trigger_id, trigger_name, zabbix_action,
         event_nseverity, host_in_maintenance, NULL, NULL, NULL FROM tci_events
  UNION ALL
  SELECT 'nqa', epoch_ms("timestamp"), dc, tenantId || '/' || vrf || '/' || source_ip || '/' || destination_ip,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, metrictype, value FROM nqa_raw
),
s AS (SELECT feed, r.rule, zabbix_action, site, entity, event_id, event_time FROM unified,
  (VALUES ('zabbix', 'icmp_unavailable', '%Unavailable by ICMPping%'), ('zabbix', 'proxy_port_unavailable', 'Unavailable by ZabbixProxyPortCheck'),
          ('zabbix', 'internet_target_unreachable', 'Internet NQA Target not reachable from%'),
          ('tci', 'icmp_unavailable', 'is Unavailable by ICMPping'), ('tci', 'compute_agent', 'Zabbix agent on%compute%'),
          ('nqa', 'probe_down', NULL)) r(rfeed, rule, pattern)
  WHERE r.rfeed = unified.feed AND CASE
    WHEN r.rfeed = 'nqa' THEN value = 0 AND metrictype IN ('CPENqaProbe', 'FOSNqaProbe')
    WHEN zabbix_action IS NULL OR zabbix_action NOT IN ('create', 'close') OR trigger_name IS NULL THEN false
    WHEN NOT (trigger_name LIKE r.pattern ESCAPE '\') THEN false
    WHEN r.rfeed = 'zabbix' THEN coalesce(tags['TRIGGER'] = 'NodeDown' OR tags['VNF-Type'] = 'hevpe'
                                          OR tags['VNF-Type'] = 'vfw-mgmt', false)
    ELSE true END)
SELECT * FROM s
