SELECT transaction_month, tier_level, transaction_name, count(*) AS txn_count,
    coalesce(sum(fee_charged), 0) AS total_fees, coalesce(sum(agent_commission), 0) AS total_commission,
    total_fees - total_commission AS margin, margin::DOUBLE / nullif(total_fees, 0) AS margin_rate
FROM fact LEFT JOIN holder USING (terminal_id) GROUP BY 1, 2, 3
