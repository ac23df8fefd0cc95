WITH records AS (
    SELECT 'dim_agents' AS name, agent_id AS record_id,
        [agent_id::VARCHAR, agent_name, business_name, terminal_id, tier_level, signup_date::VARCHAR, geo_id::VARCHAR]
            AS cells
    FROM dim_agents
    UNION ALL SELECT 'dim_geography', geo_id, [geo_id::VARCHAR, location_cluster, lga, state, region] FROM dim_geography
    UNION ALL SELECT 'dim_customers', customer_id,
        [customer_id::VARCHAR, customer_phone, kyc_status, account_type, registration_date::VARCHAR]
    FROM dim_customers
    UNION ALL SELECT 'dim_transaction_types', txn_type_id,
        [txn_type_id::VARCHAR, txn_name, direction, CASE is_financial WHEN true THEN 'True' WHEN false THEN 'False' END]
    FROM dim_transaction_types
)
SELECT 'lake/prod/dimensions/' || unnest([name || '.csv', 'archive/' || name || '_20260801.csv']) AS object_path,
    record_id, array_to_string([coalesce(cell, '') FOR cell IN records.cells], '|') AS cells
FROM records
