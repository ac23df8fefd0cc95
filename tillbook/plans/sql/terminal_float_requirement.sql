WITH running AS (
    SELECT *, sum(coalesce(paid_out, -paid_in)) OVER (
        PARTITION BY terminal_id, transaction_date ORDER BY transaction_timestamp
    ) AS drawdown
    FROM fact WHERE terminal_id IS NOT NULL AND transaction_amount > 0 AND direction IN ('IN', 'OUT') AND timely
)
SELECT terminal_id, transaction_date, count(*) AS txn_count, greatest(max(drawdown), 0) AS required_float,
    if(required_float > 0, first(transaction_timestamp ORDER BY drawdown DESC, transaction_timestamp), NULL) AS peak_at,
    last(drawdown ORDER BY transaction_timestamp) AS net_payout
FROM running GROUP BY terminal_id, transaction_date
