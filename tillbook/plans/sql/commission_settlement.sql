WITH marked AS (
    SELECT *, payable AND row_number() OVER (
        PARTITION BY transaction_date, transaction_id, payable ORDER BY transaction_timestamp, terminal_id, fee_charged
    ) = 1 AS counted
    FROM (SELECT *, transaction_id IS NOT NULL AND transaction_amount > 0 AS payable FROM fact)
    WHERE terminal_id IS NOT NULL
)
SELECT transaction_month, terminal_id, agent_id, count(*) FILTER (counted) AS payable_count,
    coalesce(sum(agent_commission), 0) AS booked_commission,
    coalesce(sum(fee_charged) FILTER (counted), 0) * 0.70 AS due_commission,
    booked_commission - due_commission AS overbooked, round(due_commission, 2) AS payout
FROM marked LEFT JOIN holder USING (terminal_id) GROUP BY 1, 2, 3
