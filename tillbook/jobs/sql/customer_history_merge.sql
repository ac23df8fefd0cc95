WITH copies AS (
    SELECT * FROM customer_snapshots WHERE snapshot_date < DATE '2026-08-01'
    UNION ALL SELECT *, DATE '2026-08-01' FROM dim_customers
), islands AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) - row_number() OVER (
        PARTITION BY customer_id, customer_phone, kyc_status, account_type ORDER BY snapshot_date
    ) AS island
    FROM copies
), spans AS (
    SELECT customer_id, customer_phone, kyc_status, account_type, island, min(snapshot_date) AS valid_from,
        max(snapshot_date) AS last_seen
    FROM islands GROUP BY ALL
), copy_dates AS (
    SELECT snapshot_date FROM copies UNION SELECT DATE '2026-08-01'
)
SELECT *, CASE DATE '2026-08-01' WHEN valid_from THEN 'OPENED' WHEN valid_to THEN 'CLOSED' ELSE 'KEPT' END
    AS merge_action
FROM (
    SELECT customer_id, valid_from,
        (SELECT min(snapshot_date) FROM copy_dates WHERE snapshot_date > last_seen) AS valid_to,
        customer_phone, kyc_status, account_type
    FROM spans
)
