SELECT agent_id, a.agent_name, a.terminal_id, tier_level, max(transaction_date) AS last_active_date,
    (DATE '2026-06-30' - last_active_date)::INT AS idle_days
FROM dim_agents a LEFT JOIN fact f ON f.terminal_id = a.terminal_id AND transaction_date <= DATE '2026-06-30'
WHERE signup_date IS NULL OR signup_date < DATE '2026-06-01'
GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (transaction_date >= DATE '2026-06-01') = 0
