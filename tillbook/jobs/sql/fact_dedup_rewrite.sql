SELECT * EXCLUDE (unnamed_row), count(*) OVER (PARTITION BY transaction_date, transaction_id, unnamed_row) - 1
    AS removed_rows
FROM (SELECT *, if(transaction_id IS NULL, f, NULL) AS unnamed_row FROM fact_daily_transactions f)
QUALIFY row_number() OVER (
    PARTITION BY transaction_date, transaction_id, unnamed_row
    ORDER BY transaction_timestamp, agent_name, terminal_id, location_cluster, state, customer_phone, kyc_status,
        transaction_name, direction, transaction_amount, fee_charged, agent_commission
) = 1
