-- The earliest delivery of each group of copies and the group size.
SELECT topic, "partition", "offset", "timestamp", key, value, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY topic, key, value) AS copies FROM monitor_messages) WHERE rn = 1
