SELECT transaction_date, transaction_id, terminal_id, fee_charged, agent_commission,
    fee_charged * 0.70 AS expected_commission,
    coalesce(agent_commission, 0) - coalesce(expected_commission, 0) AS overbooked
FROM fact WHERE agent_commission IS DISTINCT FROM fee_charged * 0.70
