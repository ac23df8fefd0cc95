SELECT DISTINCT customer_phone, transaction_timestamp, count(*) OVER recent AS rolling_count,
    sum(transaction_amount) OVER recent AS rolling_amount,
    min(transaction_date) OVER recent < transaction_date AS spans_midnight
FROM fact WHERE customer_phone IS NOT NULL AND transaction_amount > 0 AND unverified AND timely
WINDOW recent AS (
    PARTITION BY customer_phone ORDER BY epoch_us(transaction_timestamp)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
QUALIFY rolling_amount > 50000
