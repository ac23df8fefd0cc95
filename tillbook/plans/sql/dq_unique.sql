WITH keyed AS (
    SELECT 'fact_transaction' AS check_name, transaction_date::VARCHAR || '|' || transaction_id AS key_value,
        to_json(f)::VARCHAR AS whole_row
    FROM fact_daily_transactions f
    UNION ALL SELECT 'agent_terminal', terminal_id, to_json(a)::VARCHAR FROM dim_agents a
    UNION ALL SELECT 'customer_phone', customer_phone, to_json(c)::VARCHAR FROM dim_customers c
)
SELECT check_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keyed WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
