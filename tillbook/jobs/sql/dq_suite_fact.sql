WITH wide AS (
    SELECT transaction_date, count(*) AS checked_rows, count(*) - count(transaction_id) AS id_present,
        count(*) - count(terminal_id) AS terminal_present, count(*) - count(customer_phone) AS phone_present,
        count(*) - count(transaction_name) AS type_present,
        count(*) FILTER (transaction_amount IS NULL OR transaction_amount <= 0) AS amount_positive,
        count(*) FILTER (transaction_amount < 500 OR transaction_amount > 75000) AS amount_in_range,
        count(transaction_id) - count(DISTINCT transaction_id) AS id_unique,
        count(terminal_id) - count(agent_id) AS terminal_known,
        count(customer_phone) - count(customer_id) AS phone_known,
        count(*) FILTER (timely IS NOT TRUE) AS time_on_date
    FROM fact LEFT JOIN holder USING (terminal_id) LEFT JOIN phone_owner USING (customer_phone) GROUP BY 1
)
SELECT transaction_date, rule, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (transaction_date, checked_rows)) INTO NAME rule VALUE failed_rows)
