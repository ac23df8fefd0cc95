WITH dates AS (
    SELECT day, count(transaction_date) AS row_count, count(DISTINCT transaction_id) AS transactions,
        count(transaction_id) - transactions AS repeated_rows
    FROM fact_calendar LEFT JOIN fact ON transaction_date = day GROUP BY day
)
SELECT day AS transaction_date, row_count, transactions, repeated_rows,
    median(transactions) FILTER (row_count > 0) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
        AS usual_transactions,
    CASE WHEN row_count = 0 THEN 'LOST' WHEN repeated_rows * 3 >= row_count THEN 'LOADED_TWICE'
        WHEN transactions * 2 < usual_transactions THEN 'THIN' ELSE 'WHOLE' END AS verdict
FROM dates
