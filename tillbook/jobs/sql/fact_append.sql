SELECT * FROM fact_daily_transactions UNION ALL SELECT * FROM unvalidated
