SELECT * FROM late_payments ANTI JOIN fact USING (transaction_date, transaction_id)
