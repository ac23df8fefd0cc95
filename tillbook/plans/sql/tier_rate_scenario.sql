WITH volumes AS (
    SELECT agent_id, coalesce(sum(transaction_amount) FILTER (transaction_amount > 0), 0) AS volume
    FROM dim_agents LEFT JOIN fact USING (terminal_id) GROUP BY ALL
), proposed AS (
    SELECT agent_id, CASE WHEN volume = 0 THEN 'Bronze' WHEN place * 5 <= n THEN 'Gold'
        WHEN place * 2 <= n THEN 'Silver' ELSE 'Bronze' END AS proposed_tier
    FROM (SELECT *, rank() OVER (ORDER BY volume DESC) AS place, count(*) OVER () AS n FROM volumes)
)
SELECT transaction_month, proposed_tier, count(DISTINCT agent_id) AS agents,
    coalesce(sum(fee_charged), 0) AS total_fees, total_fees * 0.70 AS flat_commission,
    total_fees * CASE proposed_tier WHEN 'Gold' THEN 0.75 WHEN 'Bronze' THEN 0.65 ELSE 0.70 END AS graded_commission,
    graded_commission - flat_commission AS extra_cost, 1 - graded_commission / nullif(total_fees, 0) AS margin_rate
FROM fact LEFT JOIN holder USING (terminal_id) LEFT JOIN proposed USING (agent_id) GROUP BY 1, 2
