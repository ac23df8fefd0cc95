SELECT batch_date, txid, ts AS transaction_timestamp, terminalid AS terminal_id, phone AS customer_phone,
    txntypecode AS txn_type_id, amt AS transaction_amount, fee AS fee_charged, count(*) OVER same_id AS copies,
    count(DISTINCT (ts, terminalid, phone, txntypecode, amt, fee)) OVER same_id AS versions
FROM parsed
WHERE status = 'SUCCESS' AND txid IS NOT NULL
WINDOW same_id AS (PARTITION BY batch_date, txid)
QUALIFY row_number() OVER (PARTITION BY batch_date, txid ORDER BY ts, terminalid, phone, txntypecode, amt, fee) = 1
