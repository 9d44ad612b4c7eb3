-- Each probe path's latest state and, if down, since when.
WITH samples AS (
  SELECT DISTINCT * FROM nqa_raw
  WHERE tenantId IS NOT NULL AND vrf IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL
    AND "timestamp" IS NOT NULL AND value IS NOT NULL AND value >= 0
),
counted AS (SELECT *, epoch_ms("timestamp") AS t FROM samples),
pts AS (SELECT tenantId, vrf, source_ip, destination_ip, t, bool_or(value = 0) AS down, bool_or(value > 6) AS high FROM counted GROUP BY ALL),
lab AS (SELECT *, max(CASE WHEN NOT down THEN t END) OVER (PARTITION BY tenantId, vrf, source_ip, destination_ip ORDER BY t) AS last_up,
        max(t) OVER (PARTITION BY tenantId, vrf, source_ip, destination_ip) AS last_time FROM pts)
SELECT tenantId, vrf, source_ip, destination_ip, last_time, CASE WHEN down THEN 'down' WHEN high THEN 'high' ELSE 'up' END AS status,
       CASE WHEN down THEN (SELECT min(p.t) FROM pts p WHERE p.tenantId = lab.tenantId AND p.vrf = lab.vrf
          AND p.source_ip = lab.source_ip AND p.destination_ip = lab.destination_ip AND p.down
          AND (lab.last_up IS NULL OR p.t > lab.last_up)) END AS down_since
FROM lab WHERE t = last_time
