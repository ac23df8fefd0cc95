SELECT *, if(action = 'MOVED', 'archival/', 'landing/') || gateway || '/' || file_name AS location FROM (
    SELECT *, CASE WHEN batch_date IS NULL THEN 'IGNORED' WHEN EXISTS (
        FROM execution_logs WHERE task_id = 'merge_fact' AND execution_status = 'SUCCESS'
            AND logical_date = batch_date AND created_at > uploaded_at
    ) THEN 'MOVED' ELSE 'WAITING' END AS action
    FROM (
        SELECT gateway, file_name, uploaded_at, count(*) AS line_count, batch_date
        FROM uploaded WHERE latest GROUP BY ALL
    )
)
