WITH totals AS (
    SELECT transaction_month, terminal_id, count(*) AS txn_count, coalesce(sum(transaction_amount), 0) AS total_amount,
        coalesce(sum(fee_charged), 0) AS total_fees
    FROM fact WHERE terminal_id IS NOT NULL GROUP BY ALL
)
SELECT transaction_month, (row_number() OVER (
        PARTITION BY transaction_month ORDER BY total_fees DESC, total_amount DESC, terminal_id
    ))::INT AS position, terminal_id, agent_id, agent_name, tier_level, txn_count, total_amount, total_fees
FROM totals LEFT JOIN holder USING (terminal_id) QUALIFY position <= 10
