SELECT * FROM clean ANTI JOIN fact USING (transaction_date, transaction_id)
