SELECT *, lag(transaction_id) OVER payment AS previous_id,
    floor(epoch(transaction_timestamp - lag(transaction_timestamp) OVER payment))::BIGINT AS gap_seconds
FROM (
    SELECT DISTINCT terminal_id, customer_phone, transaction_name, transaction_amount, transaction_timestamp,
        transaction_id
    FROM fact WHERE transaction_id IS NOT NULL AND terminal_id IS NOT NULL AND customer_phone IS NOT NULL
        AND transaction_name IS NOT NULL AND transaction_amount > 0 AND timely
)
WINDOW payment AS (
    PARTITION BY terminal_id, customer_phone, transaction_name, transaction_amount
    ORDER BY transaction_timestamp, transaction_id
)
QUALIFY previous_id <> transaction_id AND epoch(transaction_timestamp - lag(transaction_timestamp) OVER payment) <= 300
