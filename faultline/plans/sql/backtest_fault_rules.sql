-- Every rule's matches compared with every down probe of the site.
WITH alarms AS (
  SELECT 'zabbix' AS feed, CASE WHEN regexp_full_match(action_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(action_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(action_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(action_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(action_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(action_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(action_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END AS event_time,
         zabbix_site AS site, host_name AS entity, event_id, trigger_name, zabbix_action, event_tags AS tags FROM zabbix_events
  UNION ALL
  SELECT 'tci', CASE WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(event_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(event_datetime, 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(event_datetime, 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(event_datetime, 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(event_datetime, 20), ':', '')) = 5 THEN CAST(substr(replace(substr(event_datetime, 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END,
         zabbix_site, host_name, event_id, trigger_name, zabbix_action,
         CASE WHEN event_tags IS NULL THEN NULL ELSE map_from_entries(list_filter(event_tags, lambda x, i: x.tag IS NOT NULL AND NOT list_contains(list_transform(event_tags[i + 1:], lambda y: y.tag), x.tag))) END FROM tci_events
),
matches AS (SELECT row_number() OVER () AS m, x.* FROM (SELECT a.feed, r.rule_id, r.rule_name, a.site, a.entity, a.event_id, a.event_time
FROM alarms a JOIN fault_rules r ON a.feed = r.feed
 AND a.trigger_name LIKE replace(replace(r.trigger_pattern, '\', '\\'), '_', '\_') ESCAPE '\'
 AND (r.action IS NULL OR a.zabbix_action = r.action)
 AND (r.tag_name IS NULL OR a.tags[r.tag_name] = r.tag_value)) x WHERE site IS NOT NULL AND event_time IS NOT NULL),
downs AS (SELECT row_number() OVER () AS d, dc AS site, epoch_ms("timestamp") AS event_time FROM nqa_raw
          WHERE value = 0 AND metrictype IN ('CPENqaProbe', 'FOSNqaProbe') AND dc IS NOT NULL AND "timestamp" IS NOT NULL),
pairs AS (SELECT rule_id, m, d FROM matches JOIN downs ON matches.site = downs.site
          AND downs.event_time BETWEEN matches.event_time - INTERVAL 300 SECOND AND matches.event_time + INTERVAL 300 SECOND),
found AS (SELECT rule_id, count(DISTINCT m) AS confirmed, count(DISTINCT d) AS downs_found FROM pairs GROUP BY ALL),
made AS (SELECT rule_id, count(*) AS matches FROM matches GROUP BY ALL)
SELECT r.rule_id, r.rule_name, coalesce(matches, 0) AS matches, coalesce(confirmed, 0) AS confirmed, coalesce(confirmed, 0) / nullif(matches, 0) AS precision,
       coalesce(downs_found, 0) AS downs_found, coalesce(downs_found, 0) / nullif((SELECT count(*) FROM downs), 0) AS recall
FROM fault_rules r LEFT JOIN made USING (rule_id) LEFT JOIN found USING (rule_id)
