WITH execution AS (
    SELECT run_id, logical_date, task_id, max(created_at) AS finish, bool_or(execution_status = 'RETRY') AS retry,
        bool_or(execution_status = 'FAILED') AND NOT bool_or(execution_status = 'SUCCESS') AS failure
    FROM execution_logs GROUP BY ALL
), timed AS (
    SELECT *, epoch(finish - (
        SELECT max(finish) FROM execution other
        WHERE other.run_id = e.run_id AND other.logical_date = e.logical_date AND other.finish < e.finish
    )) AS took
    FROM execution e
)
SELECT logical_date, task_id, count(*) AS executions, count(*) FILTER (retry) AS retried,
    count(*) FILTER (failure) AS failed, median(took) AS median_seconds, max(took) AS max_seconds
FROM timed GROUP BY ALL
