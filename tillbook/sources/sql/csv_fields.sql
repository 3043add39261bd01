-- One row per field of each correctly quoted record.
WITH split AS (
    SELECT *, regexp_extract_all(',' || raw_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS tokens
    FROM csv_records JOIN ${csv_layouts} l USING (table_name)
    WHERE record_no <> 1 AND regexp_full_match(',' || raw_text, '(?:,(?:"(?:[^"]|"")*"|[^",]*))+')
), tokens AS (
    SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM split
)
SELECT record_id, table_name, file_name, position, kinds[position] AS kind,
       CASE WHEN token LIKE '"%' THEN replace(token[2:-2], '""', '"') ELSE nullif(token, '') END
           AS value
FROM tokens
