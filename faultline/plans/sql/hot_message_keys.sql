-- The ten busiest keys per topic and their share of its messages.
WITH k AS (SELECT topic, key, count(*) AS messages FROM monitor_messages GROUP BY ALL),
t AS (SELECT topic, sum(messages) AS total FROM k GROUP BY topic),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS INTEGER) AS rank FROM k WHERE key IS NOT NULL)
SELECT r.topic, rank, key, messages, messages / total AS share FROM r JOIN t USING (topic) WHERE rank <= 10
