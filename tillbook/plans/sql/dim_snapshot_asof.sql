WITH dated AS (
    SELECT transaction_date, transaction_id, terminal_id, customer_phone,
        (SELECT max(snapshot_date) FROM agent_snapshots WHERE snapshot_date <= transaction_date) AS agent_date,
        (SELECT max(snapshot_date) FROM customer_snapshots WHERE snapshot_date <= transaction_date) AS customer_date
    FROM fact
)
SELECT transaction_date, transaction_id, f.terminal_id, f.customer_phone, agent_date AS agent_snapshot_date, agent_id,
    tier_level, geo_id, customer_date AS customer_snapshot_date, customer_id,
    coalesce(kyc_status, 'UNREGISTERED') AS kyc_status, account_type
FROM dated f
LEFT JOIN (
    FROM agent_snapshots QUALIFY agent_id = min(agent_id) OVER (PARTITION BY snapshot_date, terminal_id)
) a ON a.snapshot_date = agent_date AND a.terminal_id = f.terminal_id
LEFT JOIN (
    FROM customer_snapshots QUALIFY customer_id = min(customer_id) OVER (PARTITION BY snapshot_date, customer_phone)
) c ON c.snapshot_date = customer_date AND c.customer_phone = f.customer_phone
