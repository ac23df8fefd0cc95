WITH running AS (
    SELECT batch_date, phone, ts, sum(amt) OVER (PARTITION BY batch_date, phone ORDER BY ts) AS so_far,
        sum(amt) OVER (PARTITION BY batch_date, phone) AS day_amount
    FROM parsed LEFT JOIN phone_owner ON phone = customer_phone
    WHERE status = 'SUCCESS' AND phone IS NOT NULL AND amt > 0 AND ts::DATE = batch_date
        AND kyc_status IS DISTINCT FROM 'APPROVED'
)
SELECT batch_date, phone AS customer_phone, ts AS crossed_at, so_far AS crossed_amount, day_amount
FROM running WHERE so_far > 50000 QUALIFY row_number() OVER (PARTITION BY batch_date, phone ORDER BY ts) = 1
