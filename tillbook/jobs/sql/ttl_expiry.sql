SELECT prefix || strftime(batch_date, '%Y%m%d') AS table_name, batch_date, rows_before,
    DATE '2026-08-01' - batch_date > 7 AS expired, if(expired, 0, rows_before) AS rows_after
FROM (
    SELECT 'lnd_' AS prefix, batch_date, count(*) AS rows_before FROM raw GROUP BY batch_date
    UNION ALL SELECT 'stg_', batch_date, count(*) FILTER (status = 'SUCCESS') FROM raw GROUP BY batch_date
)
