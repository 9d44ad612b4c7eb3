-- Traffic per topic, partition and UTC hour.
SELECT topic, "partition", date_trunc('hour', timezone('UTC', "timestamp")) AS hour_start, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0) AS bytes, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values, min("offset") AS min_offset, max("offset") AS max_offset
FROM monitor_messages GROUP BY ALL
