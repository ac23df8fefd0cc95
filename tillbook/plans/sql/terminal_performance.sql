SELECT terminal_id, count(*) AS txn_count, coalesce(sum(transaction_amount), 0) AS total_amount,
    coalesce(sum(fee_charged), 0) AS total_fees, coalesce(sum(agent_commission), 0) AS total_commission,
    count(DISTINCT customer_phone) AS customers, count(DISTINCT transaction_date) AS active_days,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    total_fees::DOUBLE / nullif(sum(sum(fee_charged)) OVER (), 0) AS fee_share
FROM fact WHERE terminal_id IS NOT NULL GROUP BY terminal_id
