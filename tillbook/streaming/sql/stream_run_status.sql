WITH events AS (
    SELECT *, first(execution_status) OVER (
        PARTITION BY run_id, task_id ORDER BY created_at DESC, execution_status DESC
    ) AS final_status
    FROM execution_logs
)
SELECT run_id, max(logical_date) AS logical_date, count(DISTINCT task_id) AS tasks_seen,
    count(DISTINCT task_id) FILTER (final_status = 'SUCCESS') AS tasks_succeeded,
    min(created_at) AS first_event_at, max(created_at) AS last_event_at,
    CASE WHEN bool_or(final_status = 'FAILED') THEN 'FAILED' WHEN bool_or(final_status = 'RETRY') THEN 'RETRYING'
        WHEN bool_or(task_id = 'archive_files' AND final_status = 'SUCCESS') THEN 'DONE' ELSE 'RUNNING' END
        AS run_status
FROM events GROUP BY run_id
