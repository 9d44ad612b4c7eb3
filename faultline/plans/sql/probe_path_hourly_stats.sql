-- Per probe path and UTC hour: samples, downs, ping statistics and high values.
WITH samples AS (
  SELECT DISTINCT * FROM nqa_raw
  WHERE tenantId IS NOT NULL AND vrf IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL
    AND "timestamp" IS NOT NULL AND value IS NOT NULL AND value >= 0
),
counted AS (SELECT *, epoch_ms("timestamp") AS t FROM samples)
SELECT tenantId, vrf, source_ip, destination_ip, date_trunc('hour', t) AS hour_start, count(*) AS samples, count(*) FILTER (WHERE value = 0) AS down,
       count(*) FILTER (WHERE value >= 1) AS pings, min(value) FILTER (WHERE value >= 1) AS min_ping,
       max(value) FILTER (WHERE value >= 1) AS max_ping, avg(value) FILTER (WHERE value >= 1) AS avg_ping,
       count(*) FILTER (WHERE value > 6) AS high
FROM counted GROUP BY ALL
