SELECT transaction_date, customer_phone, count(*) AS txn_count, count(DISTINCT terminal_id) AS terminals,
    sum(transaction_amount) AS total_amount, max(transaction_amount) AS max_amount, total_amount - 50000 AS excess
FROM fact WHERE customer_phone IS NOT NULL AND transaction_amount > 0 AND unverified
GROUP BY 1, 2 HAVING total_amount > 50000
