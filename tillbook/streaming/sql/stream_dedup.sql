SELECT DISTINCT txid, ts AS transaction_timestamp, terminalid AS terminal_id, phone AS customer_phone,
    txntypecode AS txn_type_id, amt AS transaction_amount
FROM parsed WHERE status = 'SUCCESS' AND txid IS NOT NULL AND batch_date - ts::DATE BETWEEN 0 AND 2
