WITH checked AS (
    SELECT agent_id, terminal_id, 'TERM-' || (agent_id::HUGEINT + 6000) AS expected_terminal,
        CASE WHEN terminal_id IS NULL THEN 'MISSING' WHEN count(*) OVER (PARTITION BY terminal_id) > 1 THEN 'SHARED'
            WHEN terminal_id <> expected_terminal THEN 'OFF_RULE' END AS problem
    FROM dim_agents
)
SELECT agent_id, terminal_id, expected_terminal, problem, count(transaction_date) AS txn_count,
    coalesce(sum(agent_commission), 0) AS total_commission
FROM checked LEFT JOIN fact USING (terminal_id) WHERE problem IS NOT NULL GROUP BY ALL
