-- Downtime of each site and day: every instant at which a path goes down is compared with all intervals.
WITH samples AS (
  SELECT DISTINCT * FROM nqa_raw
  WHERE tenantId IS NOT NULL AND vrf IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL
    AND "timestamp" IS NOT NULL AND value IS NOT NULL AND value >= 0
),
counted AS (SELECT *, epoch_ms("timestamp") AS t FROM samples),
pts AS (SELECT tenantId, vrf, source_ip, destination_ip, t, bool_or(value = 0) AS down,
               list(DISTINCT dc) FILTER (value = 0 AND dc IS NOT NULL) AS sites FROM counted GROUP BY ALL),
next AS (SELECT *, least(coalesce(lead(t) OVER (PARTITION BY tenantId, vrf, source_ip, destination_ip ORDER BY t), t + INTERVAL 900 SECOND), t + INTERVAL 900 SECOND) AS u FROM pts),
spans AS (SELECT unnest(sites) AS site, t, u FROM next WHERE down),
days AS (SELECT site, CAST(t AS DATE) AS day, t AS s, least(u, CAST(CAST(t AS DATE) + 1 AS TIMESTAMP)) AS e FROM spans
         UNION ALL SELECT site, CAST(t AS DATE) + 1, CAST(CAST(t AS DATE) + 1 AS TIMESTAMP), u FROM spans WHERE u > CAST(CAST(t AS DATE) + 1 AS TIMESTAMP)),
starts AS (SELECT DISTINCT site, day, s AS since FROM days),
peaks AS (SELECT a.site, a.day, a.since, count(*) AS n FROM starts a JOIN days d ON a.site = d.site AND a.day = d.day AND d.s <= a.since AND d.e > a.since GROUP BY ALL),
best AS (SELECT site, day, max(n) AS peak_paths, arg_max(since, (n, -epoch_us(since))) AS peak_start FROM peaks GROUP BY ALL),
reach AS (SELECT *, max(e) OVER (PARTITION BY site, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM days),
total AS (SELECT site, day, sum(greatest(0, epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(covered), epoch_us(s))))) / 1e6 AS down_s,
                 sum(epoch_us(e) - epoch_us(s)) / 1e6 AS path_down_s FROM reach GROUP BY ALL)
SELECT site, day, down_s, path_down_s, peak_paths, peak_start FROM total JOIN best USING (site, day)
