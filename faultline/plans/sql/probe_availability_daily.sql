-- Per probe path and UTC day: samples, downs and the share up.
WITH samples AS (
  SELECT DISTINCT * FROM nqa_raw
  WHERE tenantId IS NOT NULL AND vrf IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL
    AND "timestamp" IS NOT NULL AND value IS NOT NULL AND value >= 0
),
counted AS (SELECT *, epoch_ms("timestamp") AS t FROM samples)
SELECT tenantId, vrf, source_ip, destination_ip, CAST(t AS DATE) AS day, count(*) AS samples, count(*) FILTER (WHERE value = 0) AS down,
       1 - (count(*) FILTER (WHERE value = 0)) / count(*) AS availability
FROM counted GROUP BY ALL
