WITH cells AS (
    SELECT 'landing_transactions' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM landing_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_daily_transactions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_daily_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_agents', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_agents)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'landing_transactions' AS table_name, column_name, column_type FROM (DESCRIBE landing_transactions)
    UNION ALL SELECT 'fact_daily_transactions', column_name, column_type FROM (DESCRIBE fact_daily_transactions)
    UNION ALL SELECT 'dim_agents', column_name, column_type FROM (DESCRIBE dim_agents)
    UNION ALL SELECT 'dim_customers', column_name, column_type FROM (DESCRIBE dim_customers)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    (max(length(value)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM declared LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY 1, 2
