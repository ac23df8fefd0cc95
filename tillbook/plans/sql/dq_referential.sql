SELECT check_name, orphan_value, count(*) AS row_count, min(batch_date) AS first_date, max(batch_date) AS last_date
FROM (
    SELECT 'terminal' AS check_name, terminalid AS orphan_value, batch_date
    FROM parsed ANTI JOIN dim_agents ON terminalid = terminal_id
    UNION ALL SELECT 'phone', phone, batch_date FROM parsed ANTI JOIN dim_customers ON phone = customer_phone
    UNION ALL SELECT 'type', txntypecode::VARCHAR, batch_date
    FROM parsed ANTI JOIN dim_transaction_types ON txntypecode = txn_type_id
    UNION ALL SELECT 'geo', geo_id::VARCHAR, NULL FROM dim_agents ANTI JOIN dim_geography USING (geo_id)
)
WHERE orphan_value <> '' GROUP BY ALL
