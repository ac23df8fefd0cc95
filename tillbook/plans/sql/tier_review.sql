WITH totals AS (
    SELECT agent_id, tier_level, coalesce(sum(transaction_amount) FILTER (transaction_amount > 0), 0) AS total_amount
    FROM dim_agents LEFT JOIN fact USING (terminal_id) GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (ORDER BY total_amount DESC) AS volume_rank, count(*) OVER () AS n FROM totals
)
SELECT agent_id, tier_level, total_amount, volume_rank,
    CASE WHEN total_amount = 0 THEN 'Bronze' WHEN volume_rank <= n / 5 THEN 'Gold'
        WHEN volume_rank <= n / 2 THEN 'Silver' ELSE 'Bronze' END AS proposed_tier,
    CASE sign(list_position(['Bronze', 'Silver', 'Gold'], proposed_tier)
        - list_position(['Bronze', 'Silver', 'Gold'], tier_level))
        WHEN 1 THEN 'UP' WHEN 0 THEN 'SAME' WHEN -1 THEN 'DOWN' END AS movement
FROM ranked
