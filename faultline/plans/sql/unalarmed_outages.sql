-- Every outage compared with every alarm signal.
WITH samples AS (
  SELECT DISTINCT * FROM nqa_raw
  WHERE tenantId IS NOT NULL AND vrf IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL
    AND "timestamp" IS NOT NULL AND value IS NOT NULL AND value >= 0
),
counted AS (SELECT *, epoch_ms("timestamp") AS t FROM samples),
pts AS (SELECT tenantId, vrf, source_ip, destination_ip, t, bool_or(value = 0) AS down, list(DISTINCT dc) FILTER (value = 0 AND dc IS NOT NULL) AS dcs FROM counted GROUP BY ALL),
lab AS (SELECT *, max(CASE WHEN NOT down THEN t END) OVER (PARTITION BY tenantId, vrf, source_ip, destination_ip ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_up,
        min(CASE WHEN NOT down THEN t END) OVER (PARTITION BY tenantId, vrf, source_ip, destination_ip ORDER BY t ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_up
      FROM pts),
outages AS (SELECT tenantId, vrf, source_ip, destination_ip, min(t) AS outage_start, min(next_up) AS outage_end, count(*) AS down_samples,
                   list_sort(list_distinct(coalesce(flatten(list(dcs) FILTER (dcs IS NOT NULL)), []))) AS sites
            FROM lab WHERE down GROUP BY tenantId, vrf, source_ip, destination_ip, prev_up),
unified AS (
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
alarms AS (SELECT DISTINCT site, event_time FROM signals WHERE feed <> 'nqa' AND site IS NOT NULL AND event_time IS NOT NULL)
SELECT * FROM outages o
WHERE coalesce(outage_end >= (SELECT min(event_time) FROM alarms), true) AND outage_start <= (SELECT max(event_time) FROM alarms)
  AND NOT EXISTS (SELECT 1 FROM alarms a WHERE list_contains(o.sites, a.site) AND a.event_time >= o.outage_start - INTERVAL 300 SECOND
                  AND (o.outage_end IS NULL OR a.event_time <= o.outage_end + INTERVAL 300 SECOND))
