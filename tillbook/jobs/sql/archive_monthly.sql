WITH aged AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS archive_month FROM fact_daily_transactions
    WHERE transaction_date < DATE '2026-04-01'
)
SELECT * FROM aged
UNION ALL
SELECT * FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS archive_month FROM fact_archive)
WHERE transaction_date NOT IN (SELECT transaction_date FROM aged)
