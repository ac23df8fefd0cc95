WITH events AS (
    SELECT *, regexp_extract(target_table, '^(lnd|stg|fact)_', 1) AS layer, first(execution_status) OVER (
        PARTITION BY run_id, logical_date, task_id ORDER BY created_at DESC, execution_status DESC
    ) AS final_status
    FROM execution_logs
)
SELECT run_id, logical_date,
    min(created_at) FILTER (layer = 'lnd') AS lnd_starttime, max(created_at) FILTER (layer = 'lnd') AS lnd_endtime,
    min(created_at) FILTER (layer = 'stg') AS stg_starttime, max(created_at) FILTER (layer = 'stg') AS stg_endtime,
    min(created_at) FILTER (layer = 'fact') AS fact_starttime, max(created_at) FILTER (layer = 'fact') AS fact_endtime,
    max(target_table) FILTER (layer = 'lnd') AS lnd_tablename,
    max(target_table) FILTER (layer = 'stg') AS stg_tablename,
    max(target_table) FILTER (layer = 'fact') AS fact_tablename,
    CASE WHEN bool_or(final_status = 'FAILED') THEN 'failed'
        WHEN bool_and(final_status = 'SUCCESS') AND bool_or(task_id = 'merge_fact') THEN 'success' END AS load_status
FROM events GROUP BY run_id, logical_date
