-- Fault signals per site, feed and rule over every valid message.
WITH m AS (
  SELECT topic, "partition", "offset", value, TRY(decode(value)) AS txt FROM monitor_messages
),
r AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN json_keys(txt) END AS keys FROM m
),
routed AS (
  SELECT *, CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN txt IS NULL THEN 'invalid_utf8'
      WHEN keys IS NOT NULL AND len(keys) <> len(list_distinct(keys)) THEN 'repeated_key'
      WHEN keys IS NULL THEN 'not_json_object'
      WHEN NOT (list_contains(keys, 'metrictype') OR list_contains(keys, 'action_datetime') OR list_contains(keys, 'zabbix_action'))
        THEN 'no_feed_fields' END AS reason,
    CASE WHEN value IS NULL OR txt IS NULL OR keys IS NULL OR len(keys) <> len(list_distinct(keys)) THEN 'unknown'
      WHEN list_contains(keys, 'metrictype') THEN 'nqa' WHEN list_contains(keys, 'action_datetime') THEN 'zabbix'
      WHEN list_contains(keys, 'zabbix_action') THEN 'tci' ELSE 'unknown' END AS feed
  FROM r
),
v AS (SELECT *, CASE feed WHEN 'unknown' THEN [reason]
    WHEN 'zabbix' THEN list_concat(list_transform(list_filter(keys, lambda k: NOT list_contains(['event_url', 'zabbix_environment', 'zabbix_site', 'zabbix_action', 'host_in_maintenance', 'host_name', 'host_ip', 'trigger_id', 'trigger_name', 'trigger_description', 'event_id', 'event_tags', 'event_datetime', 'event_nseverity', 'event_update_datetime', 'event_update_message', 'event_update_action', 'event_recovery_datetime', 'action_datetime'], k)), lambda k: 'extra:' || k), list_filter([CASE WHEN NOT coalesce(json_type(txt, '$.event_url') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_url' END, CASE WHEN NOT coalesce(json_type(txt, '$.zabbix_environment') IN ('VARCHAR', 'NULL'), true) THEN 'type:zabbix_environment' END, CASE WHEN NOT coalesce(json_type(txt, '$.zabbix_site') IN ('VARCHAR', 'NULL'), true) THEN 'type:zabbix_site' END, CASE WHEN NOT coalesce(json_type(txt, '$.zabbix_action') IN ('VARCHAR', 'NULL'), true) THEN 'type:zabbix_action' END, CASE WHEN NOT coalesce(json_type(txt, '$.host_in_maintenance') IN ('BOOLEAN', 'NULL'), true) THEN 'type:host_in_maintenance' END, CASE WHEN NOT coalesce(json_type(txt, '$.host_name') IN ('VARCHAR', 'NULL'), true) THEN 'type:host_name' END, CASE WHEN NOT coalesce(json_type(txt, '$.host_ip') IN ('VARCHAR', 'NULL'), true) THEN 'type:host_ip' END, CASE WHEN NOT coalesce(json_type(txt, '$.trigger_id') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.trigger_id') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.trigger_id') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.trigger_id') = 'DOUBLE' AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) = floor(CAST(json_extract(txt, '$.trigger_id') AS DOUBLE)) AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) < 9223372036854775808.0), true) THEN 'type:trigger_id' END, CASE WHEN NOT coalesce(json_type(txt, '$.trigger_name') IN ('VARCHAR', 'NULL'), true) THEN 'type:trigger_name' END, CASE WHEN NOT coalesce(json_type(txt, '$.trigger_description') IN ('VARCHAR', 'NULL'), true) THEN 'type:trigger_description' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_id') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.event_id') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.event_id') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.event_id') = 'DOUBLE' AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) = floor(CAST(json_extract(txt, '$.event_id') AS DOUBLE)) AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) < 9223372036854775808.0), true) THEN 'type:event_id' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_tags') = 'NULL' OR (json_type(txt, '$.event_tags') = 'OBJECT' AND len(list_filter(json_keys(txt, '$.event_tags'), lambda k: json_type(json_extract(txt, '$.event_tags'), '$."' || k || '"') NOT IN ('VARCHAR', 'NULL'))) = 0), true) THEN 'type:event_tags' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_datetime') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_datetime' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_nseverity') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.event_nseverity') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.event_nseverity') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.event_nseverity') = 'DOUBLE' AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) = floor(CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE)) AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) < 9223372036854775808.0), true) THEN 'type:event_nseverity' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_update_datetime') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_update_datetime' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_update_message') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_update_message' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_update_action') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_update_action' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_recovery_datetime') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_recovery_datetime' END, CASE WHEN NOT coalesce(json_type(txt, '$.action_datetime') IN ('VARCHAR', 'NULL'), true) THEN 'type:action_datetime' END], lambda x: x IS NOT NULL))
    WHEN 'tci' THEN list_concat(list_transform(list_filter(keys, lambda k: NOT list_contains(['zabbix_environment', 'event_url', 'zabbix_action', 'zabbix_site', 'host_in_maintenance', 'trigger_id', 'trigger_name', 'trigger_description', 'event_nseverity', 'event_id', 'event_update_message', 'event_update_action', 'event_tags', 'event_datetime', 'event_update_datetime', 'event_recovery_datetime', 'host_name', 'host_ip'], k)), lambda k: 'extra:' || k), list_filter([CASE WHEN NOT coalesce(json_type(txt, '$.zabbix_environment') IN ('VARCHAR', 'NULL'), true) THEN 'type:zabbix_environment' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_url') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_url' END, CASE WHEN NOT coalesce(json_type(txt, '$.zabbix_action') IN ('VARCHAR', 'NULL'), true) THEN 'type:zabbix_action' END, CASE WHEN NOT coalesce(json_type(txt, '$.zabbix_site') IN ('VARCHAR', 'NULL'), true) THEN 'type:zabbix_site' END, CASE WHEN NOT coalesce(json_type(txt, '$.host_in_maintenance') IN ('BOOLEAN', 'NULL'), true) THEN 'type:host_in_maintenance' END, CASE WHEN NOT coalesce(json_type(txt, '$.trigger_id') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.trigger_id') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.trigger_id') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.trigger_id') = 'DOUBLE' AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) = floor(CAST(json_extract(txt, '$.trigger_id') AS DOUBLE)) AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) < 9223372036854775808.0), true) THEN 'type:trigger_id' END, CASE WHEN NOT coalesce(json_type(txt, '$.trigger_name') IN ('VARCHAR', 'NULL'), true) THEN 'type:trigger_name' END, CASE WHEN NOT coalesce(json_type(txt, '$.trigger_description') IN ('VARCHAR', 'NULL'), true) THEN 'type:trigger_description' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_nseverity') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.event_nseverity') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.event_nseverity') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.event_nseverity') = 'DOUBLE' AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) = floor(CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE)) AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) < 9223372036854775808.0), true) THEN 'type:event_nseverity' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_id') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.event_id') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.event_id') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.event_id') = 'DOUBLE' AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) = floor(CAST(json_extract(txt, '$.event_id') AS DOUBLE)) AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) < 9223372036854775808.0), true) THEN 'type:event_id' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_update_message') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_update_message' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_update_action') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_update_action' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_tags') = 'NULL' OR (json_type(txt, '$.event_tags') = 'ARRAY' AND len(list_filter(CAST(json_extract(txt, '$.event_tags') AS JSON[]), lambda e: json_type(e) <> 'OBJECT' OR coalesce(json_type(e, '$.tag') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(e, '$.value') NOT IN ('VARCHAR', 'NULL'), false))) = 0), true) THEN 'type:event_tags' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_datetime') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_datetime' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_update_datetime') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_update_datetime' END, CASE WHEN NOT coalesce(json_type(txt, '$.event_recovery_datetime') IN ('VARCHAR', 'NULL'), true) THEN 'type:event_recovery_datetime' END, CASE WHEN NOT coalesce(json_type(txt, '$.host_name') IN ('VARCHAR', 'NULL'), true) THEN 'type:host_name' END, CASE WHEN NOT coalesce(json_type(txt, '$.host_ip') IN ('VARCHAR', 'NULL'), true) THEN 'type:host_ip' END], lambda x: x IS NOT NULL))
    ELSE list_concat(list_transform(list_filter(keys, lambda k: NOT list_contains(['interval', 'metrictype', 'metric', 'tenantId', 'destination_ip', 'vrf', 'source_ip', 'dc', 'timestamp', 'value'], k)), lambda k: 'extra:' || k), list_filter([CASE WHEN NOT coalesce(json_type(txt, '$.interval') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.interval') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.interval') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.interval') = 'DOUBLE' AND CAST(json_extract(txt, '$.interval') AS DOUBLE) = floor(CAST(json_extract(txt, '$.interval') AS DOUBLE)) AND CAST(json_extract(txt, '$.interval') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.interval') AS DOUBLE) < 9223372036854775808.0), true) THEN 'type:interval' END, CASE WHEN NOT coalesce(json_type(txt, '$.metrictype') IN ('VARCHAR', 'NULL'), true) THEN 'type:metrictype' END, CASE WHEN NOT coalesce(json_type(txt, '$.metric') IN ('VARCHAR', 'NULL'), true) THEN 'type:metric' END, CASE WHEN NOT coalesce(json_type(txt, '$.tenantId') IN ('VARCHAR', 'NULL'), true) THEN 'type:tenantId' END, CASE WHEN NOT coalesce(json_type(txt, '$.destination_ip') IN ('VARCHAR', 'NULL'), true) THEN 'type:destination_ip' END, CASE WHEN NOT coalesce(json_type(txt, '$.vrf') IN ('VARCHAR', 'NULL'), true) THEN 'type:vrf' END, CASE WHEN NOT coalesce(json_type(txt, '$.source_ip') IN ('VARCHAR', 'NULL'), true) THEN 'type:source_ip' END, CASE WHEN NOT coalesce(json_type(txt, '$.dc') IN ('VARCHAR', 'NULL'), true) THEN 'type:dc' END, CASE WHEN NOT coalesce(json_type(txt, '$.timestamp') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.timestamp') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.timestamp') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.timestamp') = 'DOUBLE' AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) = floor(CAST(json_extract(txt, '$.timestamp') AS DOUBLE)) AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) < 9223372036854775808.0), true) THEN 'type:timestamp' END, CASE WHEN NOT coalesce(json_type(txt, '$.value') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.value') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.value') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.value') = 'DOUBLE' AND CAST(json_extract(txt, '$.value') AS DOUBLE) = floor(CAST(json_extract(txt, '$.value') AS DOUBLE)) AND CAST(json_extract(txt, '$.value') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.value') AS DOUBLE) < 9223372036854775808.0), true) THEN 'type:value' END], lambda x: x IS NOT NULL)) END AS raw_violations FROM routed),
ok AS (SELECT feed, txt FROM v WHERE len(raw_violations) = 0),
e AS (SELECT feed, CASE WHEN feed = 'nqa' THEN json_extract_string(txt, '$.dc') ELSE json_extract_string(txt, '$.zabbix_site') END AS site,
      json_extract_string(txt, '$.trigger_name') AS trigger_name, json_extract_string(txt, '$.zabbix_action') AS zabbix_action,
      json_extract_string(txt, '$.metrictype') AS metrictype, CAST(CAST(json_extract(txt, '$.value') AS DOUBLE) AS BIGINT) AS value FROM ok),
s AS (SELECT site, feed, r.rule FROM e,
  (VALUES ('zabbix', 'icmp_unavailable'), ('zabbix', 'proxy_port_unavailable'), ('zabbix', 'internet_target_unreachable'),
          ('tci', 'icmp_unavailable'), ('tci', 'compute_agent'), ('nqa', 'probe_down')) r(rfeed, rule)
  WHERE r.rfeed = e.feed AND CASE
    WHEN r.rfeed = 'nqa' THEN value = 0 AND metrictype IN ('CPENqaProbe', 'FOSNqaProbe')
    WHEN zabbix_action IS DISTINCT FROM 'create' THEN false
    WHEN r.rfeed = 'zabbix' AND r.rule = 'icmp_unavailable' THEN contains(trigger_name, 'Unavailable by ICMPping')
    WHEN r.rfeed = 'zabbix' AND r.rule = 'proxy_port_unavailable' THEN trigger_name = 'Unavailable by ZabbixProxyPortCheck'
    WHEN r.rfeed = 'zabbix' THEN starts_with(trigger_name, 'Internet NQA Target not reachable from')
    WHEN r.rule = 'icmp_unavailable' THEN trigger_name = 'is Unavailable by ICMPping'
    ELSE starts_with(trigger_name, 'Zabbix agent on') AND contains(substr(trigger_name, 16), 'compute') END)
SELECT site, feed, rule, count(*) AS signals FROM s GROUP BY ALL
