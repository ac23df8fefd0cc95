SELECT txid AS transaction_id, ts AS transaction_timestamp, terminalid AS terminal_id, phone AS customer_phone,
    txntypecode AS txn_type_id, amt AS transaction_amount, fee AS fee_charged, status, batch_date,
    ts::DATE AS event_date, date_trunc('month', ts)::DATE AS event_month, strftime(batch_date, '%Y%m%d') AS date_token
FROM parsed
