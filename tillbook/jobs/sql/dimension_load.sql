WITH keyed AS (
    SELECT 'agent_id' AS key_column, agent_id::VARCHAR AS value FROM dim_agents
    UNION ALL SELECT 'terminal_id', terminal_id FROM dim_agents
    UNION ALL SELECT 'customer_id', customer_id::VARCHAR FROM dim_customers
    UNION ALL SELECT 'customer_phone', customer_phone FROM dim_customers
    UNION ALL SELECT 'geo_id', geo_id::VARCHAR FROM dim_geography
    UNION ALL SELECT 'txn_type_id', txn_type_id::VARCHAR FROM dim_transaction_types
), counted AS (
    SELECT key_column, nullif(value, '') AS key_value, count(*) AS n FROM keyed GROUP BY ALL
), checks (table_name, key_column) AS (
    VALUES ('dim_agents', 'agent_id'), ('dim_agents', 'terminal_id'), ('dim_customers', 'customer_id'),
        ('dim_customers', 'customer_phone'), ('dim_geography', 'geo_id'), ('dim_transaction_types', 'txn_type_id')
)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (key_value IS NULL), 0)::BIGINT AS null_keys, count(key_value) AS distinct_keys,
    count(key_value) FILTER (n > 1) AS repeated_keys, null_keys + repeated_keys = 0 AS passed
FROM checks LEFT JOIN counted USING (key_column) GROUP BY 1, 2
