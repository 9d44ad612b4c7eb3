-- Copies of each feed's template, as many as its amount.
SELECT feed, r.range AS row_id, json(template)::VARCHAR AS record
FROM feed_specs, range(greatest(amount, 0)) r WHERE json_valid(template) AND json_type(template) = 'OBJECT'
