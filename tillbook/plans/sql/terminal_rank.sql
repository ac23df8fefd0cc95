WITH totals AS (
    SELECT transaction_date, terminal_id, coalesce(sum(transaction_amount), 0) AS total_amount,
        coalesce(sum(fee_charged), 0) AS total_fees
    FROM fact WHERE terminal_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY transaction_date ORDER BY total_amount DESC) AS amount_rank,
        rank() OVER (PARTITION BY transaction_date ORDER BY total_fees DESC) AS fee_rank
    FROM totals
)
SELECT r.*, y.amount_rank - r.amount_rank AS rank_gain
FROM ranked r LEFT JOIN ranked y ON y.terminal_id = r.terminal_id AND y.transaction_date = r.transaction_date - 1
