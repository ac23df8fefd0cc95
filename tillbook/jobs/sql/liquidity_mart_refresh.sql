SELECT transaction_date, state, location_cluster, count(*) AS txn_count,
    coalesce(sum(transaction_amount) FILTER (direction = 'OUT'), 0) AS cash_out,
    coalesce(sum(transaction_amount) FILTER (direction = 'IN'), 0) AS cash_in,
    cash_out - cash_in AS net_payout, refreshed
FROM (
    SELECT *, true AS refreshed FROM clean
    UNION ALL SELECT *, false FROM fact_daily_transactions WHERE transaction_date NOT IN (SELECT batch_date FROM raw)
)
GROUP BY 1, 2, 3, refreshed
