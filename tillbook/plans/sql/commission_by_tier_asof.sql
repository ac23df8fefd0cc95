WITH dated AS (
    SELECT *, (SELECT max(snapshot_date) FROM agent_snapshots WHERE snapshot_date <= transaction_date) AS snapshot_date
    FROM fact
)
SELECT transaction_month, past.tier_level AS tier_then, holder.tier_level AS tier_now, count(*) AS txn_count,
    count(DISTINCT terminal_id) AS terminals, coalesce(sum(agent_commission), 0) AS total_commission
FROM dated
LEFT JOIN (
    FROM agent_snapshots QUALIFY agent_id = min(agent_id) OVER (PARTITION BY snapshot_date, terminal_id)
) past USING (snapshot_date, terminal_id)
LEFT JOIN holder USING (terminal_id)
GROUP BY ALL
