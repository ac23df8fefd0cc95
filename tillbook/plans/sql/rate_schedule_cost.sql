WITH rates AS (
    SELECT tier_level AS tier, valid_from, arg_max(commission_rate, rate_id) AS rate FROM commission_rates
    WHERE tier_level IS NOT NULL AND valid_from IS NOT NULL AND commission_rate IS NOT NULL GROUP BY ALL
)
SELECT transaction_month, tier_level, coalesce(sum(fee_charged), 0) AS total_fees,
    coalesce(sum(fee_charged) FILTER (rate IS NULL), 0) AS fees_without_rate, total_fees * 0.70 AS flat_commission,
    coalesce(sum(fee_charged * coalesce(rate, 0.70)), 0)::DECIMAL(38, 4) AS scheduled_commission,
    scheduled_commission - flat_commission AS extra_cost
FROM fact LEFT JOIN holder USING (terminal_id)
ASOF LEFT JOIN rates ON tier_level = tier AND transaction_date >= valid_from
GROUP BY 1, 2
