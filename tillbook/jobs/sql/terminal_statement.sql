SELECT terminal_id, row_number() OVER lines AS line_no, transaction_date, transaction_timestamp, transaction_id,
    transaction_amount, agent_commission, sum(coalesce(agent_commission, 0)) OVER lines AS running_commission
FROM fact WHERE transaction_month = DATE '2026-06-01' AND terminal_id IS NOT NULL
WINDOW lines AS (
    PARTITION BY terminal_id
    ORDER BY transaction_date, transaction_timestamp, transaction_id, transaction_amount, agent_commission
    ROWS UNBOUNDED PRECEDING
)
