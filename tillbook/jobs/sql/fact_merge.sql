SELECT *, 'KEPT' AS merge_action FROM fact_daily_transactions ANTI JOIN clean USING (transaction_date, transaction_id)
UNION ALL BY NAME
SELECT *, 'UPDATED' AS merge_action FROM clean SEMI JOIN fact USING (transaction_date, transaction_id)
UNION ALL BY NAME
SELECT *, 'INSERTED' AS merge_action FROM clean ANTI JOIN fact USING (transaction_date, transaction_id)
