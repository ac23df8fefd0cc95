WITH islands AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) - row_number() OVER (
        PARTITION BY agent_id, agent_name, business_name, terminal_id, tier_level, geo_id ORDER BY snapshot_date
    ) AS island
    FROM agent_snapshots
), spans AS (
    SELECT agent_id, agent_name, business_name, terminal_id, tier_level, geo_id, island,
        min(snapshot_date) AS valid_from, max(snapshot_date) AS last_seen
    FROM islands GROUP BY ALL
)
SELECT *, valid_to IS NULL AS is_current FROM (
    SELECT agent_id, (row_number() OVER (PARTITION BY agent_id ORDER BY valid_from))::INT AS version, agent_name,
        business_name, terminal_id, tier_level, geo_id, valid_from,
        (SELECT min(snapshot_date) FROM agent_snapshots WHERE snapshot_date > last_seen) AS valid_to
    FROM spans
)
