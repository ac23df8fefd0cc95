SELECT f.* REPLACE (
    h.agent_name AS agent_name, coalesce(f.location_cluster, h.location_cluster) AS location_cluster,
    coalesce(f.state, h.state) AS state
)
FROM fact_daily_transactions f JOIN holder h ON h.terminal_id = f.terminal_id
WHERE f.agent_name IS NULL AND (
    h.agent_name IS NOT NULL OR (f.location_cluster IS NULL AND h.location_cluster IS NOT NULL)
    OR (f.state IS NULL AND h.state IS NOT NULL)
)
