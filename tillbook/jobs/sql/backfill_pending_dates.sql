SELECT * FROM clean WHERE transaction_date NOT IN (
    SELECT logical_date FROM execution_logs WHERE task_id = 'merge_fact' AND execution_status = 'SUCCESS'
)
