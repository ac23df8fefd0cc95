WITH grid AS (
    SELECT state, unnest((SELECT list(day) FROM fact_calendar)) AS transaction_date
    FROM (SELECT DISTINCT state FROM fact WHERE state IS NOT NULL)
), daily AS (
    SELECT transaction_date, state, coalesce(sum(paid_out), 0) AS cash_out
    FROM grid LEFT JOIN fact USING (transaction_date, state) GROUP BY ALL
)
SELECT d.transaction_date, d.state, d.cash_out, avg(b.cash_out) AS baseline_mean,
    stddev_samp(b.cash_out) AS baseline_stddev,
    if(min(b.cash_out) < max(b.cash_out), (d.cash_out - baseline_mean) / baseline_stddev, NULL) AS z_score,
    coalesce(z_score > 3, false) AS surge
FROM daily d JOIN daily b ON b.state = d.state AND d.transaction_date - b.transaction_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3 HAVING count(*) = 28
