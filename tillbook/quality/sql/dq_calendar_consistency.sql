WITH dates AS (
    SELECT time_key, hour, quarter, transaction_date AS parts_date,
           CASE WHEN regexp_full_match(date, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d')
                 AND date[7:10] <> '0000'
                THEN try_strptime(date, '%d-%m-%Y %H:%M')::DATE END AS text_date
    FROM ${dated_times}
), issues AS (
    SELECT time_key, unnest([
        CASE WHEN parts_date IS NULL THEN 'bad_parts' END,
        CASE WHEN text_date IS NULL THEN 'bad_text' END,
        CASE WHEN parts_date <> text_date THEN 'date_mismatch' END,
        CASE WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'bad_hour' END,
        CASE WHEN parts_date IS NOT NULL AND quarter IS DISTINCT FROM 'Q' || quarter(parts_date)
             THEN 'bad_quarter' END
    ]) AS issue, parts_date, text_date
    FROM dates
)
SELECT * FROM issues WHERE issue IS NOT NULL
