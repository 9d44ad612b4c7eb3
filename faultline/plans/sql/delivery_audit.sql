-- Messages, bytes, null values and repeated values per topic and key.
SELECT topic, key, count(*) AS messages, coalesce(sum(octet_length(value)), 0) AS bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(value) - count(DISTINCT value) AS repeated,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM monitor_messages GROUP BY topic, key
