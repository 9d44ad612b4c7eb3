-- Cloud-alarm messages with typed fields; a value of the wrong JSON type is null and marks the record corrupt.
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
)
SELECT topic, "partition", "offset", (NOT coalesce(json_type(txt, '$.zabbix_environment') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.event_url') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.zabbix_action') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.zabbix_site') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.host_in_maintenance') IN ('BOOLEAN', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.trigger_id') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.trigger_id') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.trigger_id') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.trigger_id') = 'DOUBLE' AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) = floor(CAST(json_extract(txt, '$.trigger_id') AS DOUBLE)) AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) < 9223372036854775808.0), true) OR NOT coalesce(json_type(txt, '$.trigger_name') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.trigger_description') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.event_nseverity') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.event_nseverity') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.event_nseverity') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.event_nseverity') = 'DOUBLE' AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) = floor(CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE)) AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) < 9223372036854775808.0), true) OR NOT coalesce(json_type(txt, '$.event_id') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.event_id') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.event_id') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.event_id') = 'DOUBLE' AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) = floor(CAST(json_extract(txt, '$.event_id') AS DOUBLE)) AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) < 9223372036854775808.0), true) OR NOT coalesce(json_type(txt, '$.event_update_message') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.event_update_action') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.event_tags') = 'NULL' OR (json_type(txt, '$.event_tags') = 'ARRAY' AND len(list_filter(CAST(json_extract(txt, '$.event_tags') AS JSON[]), lambda e: json_type(e) <> 'OBJECT' OR coalesce(json_type(e, '$.tag') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(e, '$.value') NOT IN ('VARCHAR', 'NULL'), false))) = 0), true) OR NOT coalesce(json_type(txt, '$.event_datetime') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.event_update_datetime') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.event_recovery_datetime') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.host_name') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.host_ip') IN ('VARCHAR', 'NULL'), true)) AS corrupt,
       CASE WHEN coalesce(json_type(txt, '$.zabbix_environment') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.zabbix_environment') <> 'NULL' THEN json_extract_string(txt, '$.zabbix_environment') END AS "zabbix_environment",
       CASE WHEN coalesce(json_type(txt, '$.event_url') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.event_url') <> 'NULL' THEN json_extract_string(txt, '$.event_url') END AS "event_url",
       CASE WHEN coalesce(json_type(txt, '$.zabbix_action') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.zabbix_action') <> 'NULL' THEN json_extract_string(txt, '$.zabbix_action') END AS "zabbix_action",
       CASE WHEN coalesce(json_type(txt, '$.zabbix_site') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.zabbix_site') <> 'NULL' THEN json_extract_string(txt, '$.zabbix_site') END AS "zabbix_site",
       CASE WHEN coalesce(json_type(txt, '$.host_in_maintenance') IN ('BOOLEAN', 'NULL'), true) AND json_type(txt, '$.host_in_maintenance') <> 'NULL' THEN CAST(json_extract(txt, '$.host_in_maintenance') AS BOOLEAN) END AS "host_in_maintenance",
       CASE WHEN coalesce(json_type(txt, '$.trigger_id') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.trigger_id') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.trigger_id') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.trigger_id') = 'DOUBLE' AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) = floor(CAST(json_extract(txt, '$.trigger_id') AS DOUBLE)) AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) < 9223372036854775808.0), true) AND json_type(txt, '$.trigger_id') <> 'NULL' THEN CASE WHEN json_type(txt, '$.trigger_id') = 'DOUBLE' THEN CAST(CAST(json_extract(txt, '$.trigger_id') AS DOUBLE) AS BIGINT) ELSE TRY_CAST(json_extract_string(txt, '$.trigger_id') AS BIGINT) END END AS "trigger_id",
       CASE WHEN coalesce(json_type(txt, '$.trigger_name') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.trigger_name') <> 'NULL' THEN json_extract_string(txt, '$.trigger_name') END AS "trigger_name",
       CASE WHEN coalesce(json_type(txt, '$.trigger_description') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.trigger_description') <> 'NULL' THEN json_extract_string(txt, '$.trigger_description') END AS "trigger_description",
       CASE WHEN coalesce(json_type(txt, '$.event_nseverity') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.event_nseverity') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.event_nseverity') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.event_nseverity') = 'DOUBLE' AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) = floor(CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE)) AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) < 9223372036854775808.0), true) AND json_type(txt, '$.event_nseverity') <> 'NULL' THEN CASE WHEN json_type(txt, '$.event_nseverity') = 'DOUBLE' THEN CAST(CAST(json_extract(txt, '$.event_nseverity') AS DOUBLE) AS BIGINT) ELSE TRY_CAST(json_extract_string(txt, '$.event_nseverity') AS BIGINT) END END AS "event_nseverity",
       CASE WHEN coalesce(json_type(txt, '$.event_id') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.event_id') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.event_id') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.event_id') = 'DOUBLE' AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) = floor(CAST(json_extract(txt, '$.event_id') AS DOUBLE)) AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.event_id') AS DOUBLE) < 9223372036854775808.0), true) AND json_type(txt, '$.event_id') <> 'NULL' THEN CASE WHEN json_type(txt, '$.event_id') = 'DOUBLE' THEN CAST(CAST(json_extract(txt, '$.event_id') AS DOUBLE) AS BIGINT) ELSE TRY_CAST(json_extract_string(txt, '$.event_id') AS BIGINT) END END AS "event_id",
       CASE WHEN coalesce(json_type(txt, '$.event_update_message') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.event_update_message') <> 'NULL' THEN json_extract_string(txt, '$.event_update_message') END AS "event_update_message",
       CASE WHEN coalesce(json_type(txt, '$.event_update_action') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.event_update_action') <> 'NULL' THEN json_extract_string(txt, '$.event_update_action') END AS "event_update_action",
       CASE WHEN coalesce(json_type(txt, '$.event_tags') = 'NULL' OR (json_type(txt, '$.event_tags') = 'ARRAY' AND len(list_filter(CAST(json_extract(txt, '$.event_tags') AS JSON[]), lambda e: json_type(e) <> 'OBJECT' OR coalesce(json_type(e, '$.tag') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(e, '$.value') NOT IN ('VARCHAR', 'NULL'), false))) = 0), true) AND json_type(txt, '$.event_tags') <> 'NULL' THEN CAST(json_extract(txt, '$.event_tags') AS STRUCT(tag VARCHAR, "value" VARCHAR)[]) END AS "event_tags",
       CASE WHEN coalesce(json_type(txt, '$.event_datetime') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.event_datetime') <> 'NULL' THEN json_extract_string(txt, '$.event_datetime') END AS "event_datetime",
       CASE WHEN coalesce(json_type(txt, '$.event_update_datetime') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.event_update_datetime') <> 'NULL' THEN json_extract_string(txt, '$.event_update_datetime') END AS "event_update_datetime",
       CASE WHEN coalesce(json_type(txt, '$.event_recovery_datetime') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.event_recovery_datetime') <> 'NULL' THEN json_extract_string(txt, '$.event_recovery_datetime') END AS "event_recovery_datetime",
       CASE WHEN coalesce(json_type(txt, '$.host_name') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.host_name') <> 'NULL' THEN json_extract_string(txt, '$.host_name') END AS "host_name",
       CASE WHEN coalesce(json_type(txt, '$.host_ip') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.host_ip') <> 'NULL' THEN json_extract_string(txt, '$.host_ip') END AS "host_ip"
FROM routed WHERE feed = 'tci'
