WITH owners AS (
    SELECT snapshot_date, customer_phone, kyc_status AS status_then FROM customer_snapshots
    QUALIFY customer_id = min(customer_id) OVER (PARTITION BY snapshot_date, customer_phone)
), dated AS (
    SELECT * FROM fact
    ASOF JOIN (SELECT DISTINCT snapshot_date FROM customer_snapshots) ON transaction_date >= snapshot_date
)
SELECT transaction_month, coalesce(kyc_status, 'UNREGISTERED') AS booked_status,
    coalesce(status_then, 'UNREGISTERED') AS status_in_force, count(*) AS txn_count,
    count(DISTINCT customer_phone) AS customers, coalesce(sum(transaction_amount), 0) AS total_amount
FROM dated LEFT JOIN owners USING (snapshot_date, customer_phone)
WHERE customer_phone IS NOT NULL AND booked_status <> status_in_force GROUP BY 1, 2, 3
