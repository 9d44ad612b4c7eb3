-- Runs of consecutive down times per probe path.
WITH samples AS (
  SELECT DISTINCT * FROM nqa_raw
  WHERE tenantId IS NOT NULL AND vrf IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL
    AND "timestamp" IS NOT NULL AND value IS NOT NULL AND value >= 0
),
counted AS (SELECT *, epoch_ms("timestamp") AS t FROM samples),
pts AS (SELECT tenantId, vrf, source_ip, destination_ip, t, bool_or(value = 0) AS down FROM counted GROUP BY ALL),
lab AS (SELECT *, max(CASE WHEN NOT down THEN t END) OVER (PARTITION BY tenantId, vrf, source_ip, destination_ip ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_up,
        min(CASE WHEN NOT down THEN t END) OVER (PARTITION BY tenantId, vrf, source_ip, destination_ip ORDER BY t ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_up
      FROM pts)
SELECT tenantId, vrf, source_ip, destination_ip, min(t) AS outage_start, min(next_up) AS outage_end, count(*) AS down_samples
FROM lab WHERE down GROUP BY tenantId, vrf, source_ip, destination_ip, prev_up
