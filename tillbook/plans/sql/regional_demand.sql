WITH areas AS (
    SELECT g.region, g.geo_id, g.state, (SELECT count(*) FROM dim_agents a WHERE a.geo_id = g.geo_id) AS agents,
        count(DISTINCT f.terminal_id) AS active_agents, count(transaction_date) AS txn_count,
        coalesce(sum(transaction_amount), 0) AS total_amount, coalesce(sum(paid_out), 0) AS cash_out
    FROM dim_geography g LEFT JOIN holder h ON h.geo_id = g.geo_id LEFT JOIN fact f ON f.terminal_id = h.terminal_id
    GROUP BY 1, 2, 3
)
SELECT *, active_agents = 0 AS underserved FROM (
    SELECT 'area' AS level, * FROM areas
    UNION ALL
    SELECT 'region', region, NULL, NULL, sum(agents)::BIGINT, sum(active_agents)::BIGINT, sum(txn_count)::BIGINT,
        sum(total_amount), sum(cash_out)
    FROM areas GROUP BY region
)
