-- Pings above 6 and above three times the median ping of their path.
WITH samples AS (
  SELECT DISTINCT * FROM nqa_raw
  WHERE tenantId IS NOT NULL AND vrf IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL
    AND "timestamp" IS NOT NULL AND value IS NOT NULL AND value >= 0
),
b AS (SELECT tenantId, vrf, source_ip, destination_ip, quantile_disc(value, 0.5) AS baseline
      FROM samples WHERE value >= 1 GROUP BY ALL)
SELECT 'nqa' AS feed, 'probe_high_latency' AS rule, dc AS site,
       tenantId || '/' || vrf || '/' || source_ip || '/' || destination_ip AS entity, CAST(NULL AS BIGINT) AS event_id,
       epoch_ms("timestamp") AS event_time, value, baseline
FROM samples JOIN b USING (tenantId, vrf, source_ip, destination_ip)
WHERE metrictype IN ('CPENqaProbe', 'FOSNqaProbe') AND value > 6 AND CAST(value AS HUGEINT) > 3 * CAST(baseline AS HUGEINT)
