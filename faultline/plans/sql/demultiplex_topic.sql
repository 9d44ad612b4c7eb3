-- Each message of the mixed topic with the topic of its feed, bytes unchanged.
WITH m AS (
  SELECT topic, "partition", "offset", key, value, TRY(decode(value)) AS txt FROM monitor_messages WHERE topic = 'netmon.events'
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
SELECT "partition", "offset", CASE feed WHEN 'zabbix' THEN 'netmon.alarms.zabbix' WHEN 'tci' THEN 'netmon.alarms.tci'
       WHEN 'nqa' THEN 'netmon.probes.nqa' ELSE 'netmon.deadletter' END AS target_topic, key, value FROM routed
