WITH known AS (
    SELECT dimension, key_value, key_value AS text, ${folded_text} AS folded FROM ${dimension_keys}
), used AS (
    SELECT *, key_value AS text, ${folded_text} AS folded FROM ${fact_key_usage}
)
SELECT dimension, key_value, fact_rows, revenue,
       EXISTS (FROM known k WHERE k.dimension = used.dimension AND k.folded = used.folded)
           AS repairable
FROM used ANTI JOIN known USING (dimension, key_value)
