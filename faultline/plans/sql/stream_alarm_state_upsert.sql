-- Current state of each alarm problem from the valid messages' counted actions.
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
ok AS (SELECT * FROM v WHERE len(raw_violations) = 0),
ev AS (SELECT topic, "partition", "offset", feed, txt,
  CASE feed WHEN 'zabbix' THEN CASE WHEN regexp_full_match(json_extract_string(txt, '$.action_datetime'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(json_extract_string(txt, '$.action_datetime'), 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(json_extract_string(txt, '$.action_datetime'), 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(json_extract_string(txt, '$.action_datetime'), 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(json_extract_string(txt, '$.action_datetime'), 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(json_extract_string(txt, '$.action_datetime'), 20), ':', '')) = 5 THEN CAST(substr(replace(substr(json_extract_string(txt, '$.action_datetime'), 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END WHEN 'tci' THEN CASE WHEN regexp_full_match(json_extract_string(txt, '$.event_datetime'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?') THEN try_strptime(substr(json_extract_string(txt, '$.event_datetime'), 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CASE WHEN substr(json_extract_string(txt, '$.event_datetime'), 20) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(substr(json_extract_string(txt, '$.event_datetime'), 20), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(replace(substr(json_extract_string(txt, '$.event_datetime'), 20), ':', ''), 2, 2) AS INTEGER) * 60 + CASE WHEN length(replace(substr(json_extract_string(txt, '$.event_datetime'), 20), ':', '')) = 5 THEN CAST(substr(replace(substr(json_extract_string(txt, '$.event_datetime'), 20), ':', ''), 4, 2) AS INTEGER) ELSE 0 END) END) END
       ELSE epoch_ms(CASE WHEN coalesce(json_type(txt, '$.timestamp') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.timestamp') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.timestamp') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.timestamp') = 'DOUBLE' AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) = floor(CAST(json_extract(txt, '$.timestamp') AS DOUBLE)) AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) < 9223372036854775808.0), true) AND json_type(txt, '$.timestamp') <> 'NULL' THEN CASE WHEN json_type(txt, '$.timestamp') = 'DOUBLE' THEN CAST(CAST(json_extract(txt, '$.timestamp') AS DOUBLE) AS BIGINT) ELSE TRY_CAST(json_extract_string(txt, '$.timestamp') AS BIGINT) END END) END AS event_time,
  CASE feed WHEN 'nqa' THEN CASE WHEN coalesce(json_type(txt, '$.dc') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.dc') <> 'NULL' THEN json_extract_string(txt, '$.dc') END ELSE CASE WHEN coalesce(json_type(txt, '$.zabbix_site') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.zabbix_site') <> 'NULL' THEN json_extract_string(txt, '$.zabbix_site') END END AS site,
  CASE feed WHEN 'nqa' THEN CASE WHEN coalesce(json_type(txt, '$.tenantId') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.tenantId') <> 'NULL' THEN json_extract_string(txt, '$.tenantId') END || '/' || CASE WHEN coalesce(json_type(txt, '$.vrf') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.vrf') <> 'NULL' THEN json_extract_string(txt, '$.vrf') END || '/' || CASE WHEN coalesce(json_type(txt, '$.source_ip') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.source_ip') <> 'NULL' THEN json_extract_string(txt, '$.source_ip') END || '/' || CASE WHEN coalesce(json_type(txt, '$.destination_ip') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.destination_ip') <> 'NULL' THEN json_extract_string(txt, '$.destination_ip') END
       ELSE CASE WHEN coalesce(json_type(txt, '$.host_name') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.host_name') <> 'NULL' THEN json_extract_string(txt, '$.host_name') END END AS entity,
  CASE WHEN feed <> 'nqa' THEN CASE WHEN coalesce(json_type(txt, '$.event_id') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.event_id') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.event_id') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.event_id') = 'DOUBLE' AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) = floor(CAST(json_extract(txt, '$.event_id') AS DOUBLE)) AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) < 9223372036854775808.0), true) AND json_type(txt, '$.event_id') <> 'NULL' THEN CASE WHEN json_type(txt, '$.event_id') = 'DOUBLE' THEN CAST(CAST(json_extract(txt, '$.event_id') AS DOUBLE) AS BIGINT) ELSE TRY_CAST(json_extract_string(txt, '$.event_id') AS BIGINT) END END END AS event_id,
  CASE WHEN feed <> 'nqa' THEN CASE WHEN coalesce(json_type(txt, '$.trigger_id') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.trigger_id') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.trigger_id') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.trigger_id') = 'DOUBLE' AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) = floor(CAST(json_extract(txt, '$.trigger_id') AS DOUBLE)) AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) < 9223372036854775808.0), true) AND json_type(txt, '$.trigger_id') <> 'NULL' THEN CASE WHEN json_type(txt, '$.trigger_id') = 'DOUBLE' THEN CAST(CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) AS BIGINT) ELSE TRY_CAST(json_extract_string(txt, '$.trigger_id') AS BIGINT) END END END AS trigger_id,
  CASE WHEN feed <> 'nqa' THEN CASE WHEN coalesce(json_type(txt, '$.trigger_name') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.trigger_name') <> 'NULL' THEN json_extract_string(txt, '$.trigger_name') END END AS trigger_name,
  CASE WHEN feed <> 'nqa' THEN CASE WHEN coalesce(json_type(txt, '$.zabbix_action') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.zabbix_action') <> 'NULL' THEN json_extract_string(txt, '$.zabbix_action') END END AS zabbix_action,
  CASE WHEN feed <> 'nqa' THEN CASE WHEN coalesce(json_type(txt, '$.event_nseverity') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.event_nseverity') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.event_nseverity') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.event_nseverity') = 'DOUBLE' AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) = floor(CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE)) AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) < 9223372036854775808.0), true) AND json_type(txt, '$.event_nseverity') <> 'NULL' THEN CASE WHEN json_type(txt, '$.event_nseverity') = 'DOUBLE' THEN CAST(CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) AS BIGINT) ELSE TRY_CAST(json_extract_string(txt, '$.event_nseverity') AS BIGINT) END END END AS event_nseverity,
  CASE WHEN feed <> 'nqa' THEN CASE WHEN coalesce(json_type(txt, '$.host_in_maintenance') IN ('BOOLEAN', 'NULL'), true) AND json_type(txt, '$.host_in_maintenance') <> 'NULL' THEN CAST(json_extract(txt, '$.host_in_maintenance') AS BOOLEAN) END END AS host_in_maintenance,
  CASE feed WHEN 'zabbix' THEN CAST(json_extract(txt, '$.event_tags') AS MAP(VARCHAR, VARCHAR))
       WHEN 'tci' THEN CASE WHEN CAST(json_extract(txt, '$.event_tags') AS STRUCT(tag VARCHAR, "value" VARCHAR)[]) IS NULL THEN NULL ELSE map_from_entries(list_filter(CAST(json_extract(txt, '$.event_tags') AS STRUCT(tag VARCHAR, "value" VARCHAR)[]), lambda x, i: x.tag IS NOT NULL AND NOT list_contains(list_transform(CAST(json_extract(txt, '$.event_tags') AS STRUCT(tag VARCHAR, "value" VARCHAR)[])[i + 1:], lambda y: y.tag), x.tag))) END END AS tags,
  CASE WHEN feed = 'nqa' THEN CASE WHEN coalesce(json_type(txt, '$.metrictype') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.metrictype') <> 'NULL' THEN json_extract_string(txt, '$.metrictype') END END AS metrictype,
  CASE WHEN feed = 'nqa' THEN CASE WHEN coalesce(json_type(txt, '$.value') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.value') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.value') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.value') = 'DOUBLE' AND CAST(json_extract(txt, '$.value') AS DOUBLE) = floor(CAST(json_extract(txt, '$.value') AS DOUBLE)) AND CAST(json_extract(txt, '$.value') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.value') AS DOUBLE) < 9223372036854775808.0), true) AND json_type(txt, '$.value') <> 'NULL' THEN CASE WHEN json_type(txt, '$.value') = 'DOUBLE' THEN CAST(CAST(json_extract(txt, '$.value') AS DOUBLE) AS BIGINT) ELSE TRY_CAST(json_extract_string(txt, '$.value') AS BIGINT) END END END AS value
  FROM ok),
counted AS (SELECT *, CASE zabbix_action WHEN 'create' THEN 1 WHEN 'update' THEN 2 WHEN 'close' THEN 3 END AS r FROM ev
  WHERE feed IN ('zabbix', 'tci') AND event_id IS NOT NULL AND event_time IS NOT NULL
    AND zabbix_action IN ('create', 'update', 'close'))
SELECT feed, event_id, arg_max(zabbix_action, (event_time, r)) AS state, max(event_time) AS state_time,
       min(event_time) AS first_seen, count(DISTINCT json(txt)) AS distinct_rows FROM counted GROUP BY feed, event_id
