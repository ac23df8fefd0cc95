SELECT transaction_date, transaction_month, transaction_id, terminal_id, agent_id, business_name, tier_level, lga,
    region, customer_phone, customer_id, account_type, transaction_amount,
    coalesce(paid_out, -paid_in) AS signed_amount, agent_commission
FROM fact LEFT JOIN holder USING (terminal_id) LEFT JOIN phone_owner USING (customer_phone)
