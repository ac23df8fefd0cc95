WITH merged AS (
    FROM fact_daily_transactions ANTI JOIN clean USING (transaction_date, transaction_id) UNION ALL BY NAME FROM clean
), booked AS (
    FROM merged UNION ALL BY NAME FROM late_payments ANTI JOIN merged USING (transaction_date, transaction_id)
), repaired AS (
    SELECT b.* REPLACE (
        coalesce(b.agent_name, h.agent_name) AS agent_name, coalesce(b.state, h.state) AS state,
        coalesce(b.location_cluster, h.location_cluster) AS location_cluster
    ), if(transaction_date < DATE '2026-05-01', 'archive', 'fact') AS store
    FROM booked b LEFT JOIN holder h ON h.terminal_id = if(b.agent_name IS NULL, b.terminal_id, NULL)
)
FROM repaired
UNION ALL BY NAME
SELECT *, 'archive' AS store FROM fact_archive
WHERE transaction_date NOT IN (SELECT transaction_date FROM fact WHERE transaction_date < DATE '2026-05-01')
