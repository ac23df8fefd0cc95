SELECT coalesce(f.kyc_status, 'UNREGISTERED') AS kyc_status, customer_id IS NOT NULL AS customer_matched, account_type,
    transaction_name, count(*) AS txn_count, count(DISTINCT customer_phone) AS customers,
    coalesce(sum(transaction_amount), 0) AS total_amount, avg(transaction_amount) AS mean_amount,
    max(transaction_amount) AS max_amount
FROM fact f LEFT JOIN phone_owner USING (customer_phone) GROUP BY ALL
