-- The pool element drawn for every pool field of every generated row of every valid feed (seed 42).
WITH checked AS (
  SELECT *,
    json_valid(template) AND json_type(template) = 'OBJECT' AS template_ok,
    field_spec IS NOT NULL AND json_valid(field_spec) AND json_type(field_spec) = 'OBJECT' AS spec_ok
  FROM feed_specs
),
reasons AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN NOT template_ok THEN 'template_not_object' END,
      CASE WHEN field_spec IS NULL THEN 'spec_missing' END,
      CASE WHEN field_spec IS NOT NULL AND NOT spec_ok THEN 'spec_not_object' END,
      CASE WHEN spec_ok AND len(list_filter(json_keys(field_spec), lambda k: json_type(field_spec, '$."' || k || '"') = 'ARRAY'
           AND json_array_length(field_spec, '$."' || k || '"') = 0)) > 0 THEN 'empty_pool' END,
      CASE WHEN spec_ok AND len(list_filter(json_keys(field_spec), lambda k: json_type(field_spec, '$."' || k || '"') <> 'ARRAY'
           AND coalesce(json_extract_string(field_spec, '$."' || k || '"') NOT IN ('RAND_TIME_MILLI', 'RAND_TIME_ISO8601')
                        OR json_type(field_spec, '$."' || k || '"') <> 'VARCHAR', true))) > 0 THEN 'unknown_token' END,
      CASE WHEN (period_start IS NULL) <> (period_end IS NULL) OR period_start >= period_end THEN 'bad_period' END,
      CASE WHEN amount < 0 THEN 'bad_amount' END], lambda x: x IS NOT NULL)) AS reasons
  FROM checked
),
pools AS (SELECT feed, amount, k AS field, CAST(json_extract(field_spec, '$."' || k || '"') AS JSON[]) AS pool
  FROM reasons, UNNEST(json_keys(field_spec)) t(k)
  WHERE len(reasons) = 0 AND json_type(field_spec, '$."' || k || '"') = 'ARRAY' AND list_contains(json_keys(template), k))
SELECT feed, field, r.range AS row_id,
       CAST(pool[1 + (('0x' || substr(md5(concat_ws(':', '42', feed, field, r.range::VARCHAR)), 1, 15))::BIGINT % len(pool))] AS VARCHAR) AS value
FROM pools, range(amount) r
