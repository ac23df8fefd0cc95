WITH sent AS (
    SELECT batch_date AS transaction_date, txid AS transaction_id, count(*) AS n, sum(amt) AS total
    FROM parsed WHERE status = 'SUCCESS' AND txid IS NOT NULL GROUP BY ALL
), booked AS (
    SELECT transaction_date, transaction_id, count(*) AS n, sum(transaction_amount) AS total
    FROM fact WHERE transaction_id IS NOT NULL AND transaction_date IN (SELECT batch_date FROM raw) GROUP BY ALL
)
SELECT transaction_date, transaction_id, coalesce(sent.n, 0) AS landing_rows, coalesce(booked.n, 0) AS fact_rows,
    coalesce(sent.total, 0) AS landing_amount, coalesce(booked.total, 0) AS fact_amount,
    CASE WHEN booked.n IS NULL THEN 'MISSING_IN_FACT' WHEN sent.n IS NULL THEN 'MISSING_IN_LANDING'
        WHEN sent.n <> booked.n THEN 'COUNT_DIFFERS' WHEN landing_amount <> fact_amount THEN 'AMOUNT_DIFFERS'
        ELSE 'MATCHED' END AS verdict
FROM sent FULL JOIN booked USING (transaction_date, transaction_id)
