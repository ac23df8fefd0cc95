WITH considered AS (
    SELECT * FROM dim_agents JOIN (SELECT DISTINCT transaction_month FROM fact)
    ON signup_date IS NULL OR signup_date < transaction_month
), totals AS (
    SELECT transaction_month, agent_id, terminal_id, tier_level, count(transaction_date) AS txn_count,
        coalesce(sum(transaction_amount), 0) AS total_amount
    FROM considered LEFT JOIN fact USING (transaction_month, terminal_id) GROUP BY ALL
)
SELECT *, avg(total_amount) OVER tier AS tier_average FROM totals
WINDOW tier AS (PARTITION BY transaction_month, tier_level)
QUALIFY total_amount * 2 * count(*) OVER tier < sum(total_amount) OVER tier
