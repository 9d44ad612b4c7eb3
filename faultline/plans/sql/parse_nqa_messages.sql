-- Probe messages with typed fields; a value of the wrong JSON type is null and marks the record corrupt.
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
SELECT topic, "partition", "offset", (NOT coalesce(json_type(txt, '$.interval') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.interval') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.interval') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.interval') = 'DOUBLE' AND CAST(json_extract(txt, '$.interval') AS DOUBLE) = floor(CAST(json_extract(txt, '$.interval') AS DOUBLE)) AND CAST(json_extract(txt, '$.interval') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.interval') AS DOUBLE) < 9223372036854775808.0), true) OR NOT coalesce(json_type(txt, '$.metrictype') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.metric') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.tenantId') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.destination_ip') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.vrf') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.source_ip') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.dc') IN ('VARCHAR', 'NULL'), true) OR NOT coalesce(json_type(txt, '$.timestamp') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.timestamp') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.timestamp') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.timestamp') = 'DOUBLE' AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) = floor(CAST(json_extract(txt, '$.timestamp') AS DOUBLE)) AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) < 9223372036854775808.0), true) OR NOT coalesce(json_type(txt, '$.value') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.value') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.value') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.value') = 'DOUBLE' AND CAST(json_extract(txt, '$.value') AS DOUBLE) = floor(CAST(json_extract(txt, '$.value') AS DOUBLE)) AND CAST(json_extract(txt, '$.value') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.value') AS DOUBLE) < 9223372036854775808.0), true)) AS corrupt,
       CASE WHEN coalesce(json_type(txt, '$.interval') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.interval') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.interval') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.interval') = 'DOUBLE' AND CAST(json_extract(txt, '$.interval') AS DOUBLE) = floor(CAST(json_extract(txt, '$.interval') AS DOUBLE)) AND CAST(json_extract(txt, '$.interval') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.interval') AS DOUBLE) < 9223372036854775808.0), true) AND json_type(txt, '$.interval') <> 'NULL' THEN CASE WHEN json_type(txt, '$.interval') = 'DOUBLE' THEN CAST(CAST(json_extract(txt, '$.interval') AS DOUBLE) AS BIGINT) ELSE TRY_CAST(json_extract_string(txt, '$.interval') AS BIGINT) END END AS "interval",
       CASE WHEN coalesce(json_type(txt, '$.metrictype') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.metrictype') <> 'NULL' THEN json_extract_string(txt, '$.metrictype') END AS "metrictype",
       CASE WHEN coalesce(json_type(txt, '$.metric') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.metric') <> 'NULL' THEN json_extract_string(txt, '$.metric') END AS "metric",
       CASE WHEN coalesce(json_type(txt, '$.tenantId') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.tenantId') <> 'NULL' THEN json_extract_string(txt, '$.tenantId') END AS "tenantId",
       CASE WHEN coalesce(json_type(txt, '$.destination_ip') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.destination_ip') <> 'NULL' THEN json_extract_string(txt, '$.destination_ip') END AS "destination_ip",
       CASE WHEN coalesce(json_type(txt, '$.vrf') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.vrf') <> 'NULL' THEN json_extract_string(txt, '$.vrf') END AS "vrf",
       CASE WHEN coalesce(json_type(txt, '$.source_ip') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.source_ip') <> 'NULL' THEN json_extract_string(txt, '$.source_ip') END AS "source_ip",
       CASE WHEN coalesce(json_type(txt, '$.dc') IN ('VARCHAR', 'NULL'), true) AND json_type(txt, '$.dc') <> 'NULL' THEN json_extract_string(txt, '$.dc') END AS "dc",
       CASE WHEN coalesce(json_type(txt, '$.timestamp') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.timestamp') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.timestamp') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.timestamp') = 'DOUBLE' AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) = floor(CAST(json_extract(txt, '$.timestamp') AS DOUBLE)) AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.timestamp') AS DOUBLE) < 9223372036854775808.0), true) AND json_type(txt, '$.timestamp') <> 'NULL' THEN CASE WHEN json_type(txt, '$.timestamp') = 'DOUBLE' THEN CAST(CAST(json_extract(txt, '$.timestamp') AS DOUBLE) AS BIGINT) ELSE TRY_CAST(json_extract_string(txt, '$.timestamp') AS BIGINT) END END AS "timestamp",
       CASE WHEN coalesce(json_type(txt, '$.value') IN ('BIGINT', 'NULL') OR (json_type(txt, '$.value') = 'UBIGINT' AND TRY_CAST(json_extract(txt, '$.value') AS BIGINT) IS NOT NULL) OR (json_type(txt, '$.value') = 'DOUBLE' AND CAST(json_extract(txt, '$.value') AS DOUBLE) = floor(CAST(json_extract(txt, '$.value') AS DOUBLE)) AND CAST(json_extract(txt, '$.value') AS DOUBLE) >= -9223372036854775808.0 AND CAST(json_extract(txt, '$.value') AS DOUBLE) < 9223372036854775808.0), true) AND json_type(txt, '$.value') <> 'NULL' THEN CASE WHEN json_type(txt, '$.value') = 'DOUBLE' THEN CAST(CAST(json_extract(txt, '$.value') AS DOUBLE) AS BIGINT) ELSE TRY_CAST(json_extract_string(txt, '$.value') AS BIGINT) END END AS "value"
FROM routed WHERE feed = 'nqa'
