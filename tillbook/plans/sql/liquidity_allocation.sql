WITH needs AS (
    SELECT day, state, location_cluster, coalesce(sum(paid_out), 0) - coalesce(sum(paid_in), 0) AS need
    FROM fact_calendar JOIN fact ON transaction_date BETWEEN day - 6 AND day
    WHERE state IS NOT NULL AND location_cluster IS NOT NULL GROUP BY ALL HAVING need > 0
), quotas AS (
    SELECT *, (need * 100)::HUGEINT * 100000000 AS claim, sum((need * 100)::HUGEINT) OVER (PARTITION BY day) AS whole
    FROM needs
)
SELECT day AS allocation_date, state, location_cluster, need, (claim // whole + if(
    row_number() OVER (PARTITION BY day ORDER BY claim % whole DESC, state, location_cluster)
        <= 100000000 - sum(claim // whole) OVER (PARTITION BY day), 1, 0))::BIGINT AS allocation
FROM quotas
