-- dim_time with the date that each row's parts make.
SELECT *,
       CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END
           AS transaction_date
FROM dim_time
