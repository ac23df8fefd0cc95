SELECT transaction_date, tier_level, count(*) AS txn_count, count(DISTINCT agent_id) AS agents,
    coalesce(sum(agent_commission), 0) AS total_commission
FROM fact LEFT JOIN holder USING (terminal_id) GROUP BY ALL
