SELECT run_id, task_id, logical_date, target_table, rows_processed, execution_status, created_at,
    count(*) OVER task AS event_count, count(*) FILTER (execution_status = 'RETRY') OVER task AS retry_count,
    min(created_at) OVER task AS first_event_at
FROM (SELECT DISTINCT * FROM execution_logs)
WINDOW task AS (PARTITION BY run_id, task_id)
QUALIFY row_number() OVER (
    PARTITION BY run_id, task_id
    ORDER BY created_at DESC, execution_status DESC, rows_processed DESC, target_table DESC, logical_date DESC
) = 1
