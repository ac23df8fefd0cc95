WITH balances AS (
    SELECT transaction_date, state, location_cluster, coalesce(sum(paid_in), 0) - coalesce(sum(paid_out), 0) AS balance
    FROM fact WHERE state IS NOT NULL AND location_cluster IS NOT NULL GROUP BY ALL
), queued AS (
    SELECT *, sum(abs(balance)) OVER (
        PARTITION BY transaction_date, state, sign(balance) ORDER BY abs(balance) DESC, location_cluster
    ) AS high, high - abs(balance) AS low
    FROM balances
), givers AS (
    SELECT transaction_date, state, location_cluster, low, high FROM queued WHERE balance > 0
    UNION ALL
    SELECT transaction_date, state, NULL, sum(greatest(balance, 0)), sum(abs(balance)) FROM balances GROUP BY 1, 2
)
SELECT transaction_date, state, g.location_cluster AS from_cluster, t.location_cluster AS to_cluster,
    least(g.high, t.high) - greatest(g.low, t.low) AS transfer_amount
FROM givers g JOIN queued t USING (transaction_date, state) WHERE t.balance < 0 AND transfer_amount > 0
