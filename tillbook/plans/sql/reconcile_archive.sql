SELECT transaction_date,
    count(*) FILTER (side = 'fact') AS fact_rows, count(*) FILTER (side = 'archive') AS archive_rows,
    count(*) FILTER (side = 'both') AS matched_rows, fact_rows - matched_rows AS only_in_fact,
    archive_rows - matched_rows AS only_in_archive,
    fact_rows > 0 AND only_in_fact = 0 AND only_in_archive = 0 AS safe_to_drop
FROM (
    SELECT transaction_date, 'fact' AS side FROM fact_daily_transactions
    UNION ALL SELECT transaction_date, 'archive' FROM fact_archive
    UNION ALL SELECT transaction_date, 'both' FROM (FROM fact_daily_transactions INTERSECT ALL FROM fact_archive)
)
GROUP BY transaction_date
