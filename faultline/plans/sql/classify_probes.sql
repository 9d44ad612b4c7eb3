-- Customer and fabric probe samples with their status.
SELECT *, CASE WHEN value = 0 THEN 'down' WHEN value BETWEEN 1 AND 6 THEN 'up' WHEN value > 6 THEN 'high' ELSE 'unknown' END AS status
FROM nqa_raw WHERE metrictype IN ('CPENqaProbe', 'FOSNqaProbe')
