-- Each spec's validity, the reasons it is rejected, and the spec keys its template lacks.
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
)
SELECT feed, len(reasons) = 0 AS valid, reasons,
       CASE WHEN spec_ok THEN list_sort(list_filter(json_keys(field_spec), lambda k: NOT template_ok
            OR NOT list_contains(json_keys(template), k))) ELSE [] END AS ignored_fields FROM reasons
