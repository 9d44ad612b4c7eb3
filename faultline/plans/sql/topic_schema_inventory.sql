-- Fields and JSON types of each feed's readable messages.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt FROM monitor_messages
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
ok AS (SELECT feed, "timestamp", txt, keys FROM routed WHERE reason IS NULL OR reason = 'no_feed_fields'),
totals AS (SELECT feed, count(*) AS total FROM ok GROUP BY feed),
f AS (SELECT feed, "timestamp", txt, unnest(keys) AS field FROM ok),
v AS (SELECT *, json_type(txt, '$."' || field || '"') AS t, json_extract_string(txt, '$."' || field || '"') AS v FROM f)
SELECT feed, field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'NULL' THEN 'null' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
    ELSE CASE WHEN TRY_CAST(v AS DOUBLE) = floor(TRY_CAST(v AS DOUBLE)) THEN 'integer' ELSE 'number' END END AS json_type,
  count(*) AS messages, count(*) / any_value(total) AS share, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM v JOIN totals USING (feed) GROUP BY feed, field, 3
