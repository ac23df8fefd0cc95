WITH sound AS (
    SELECT *, ts::DATE AS transaction_date, (batch_date - ts::DATE)::INT AS days_late FROM screened
    WHERE status = 'SUCCESS' AND is_financial AND reasons IN ('', 'OUT_OF_BATCH')
)
SELECT transaction_date, txid, ts AS transaction_timestamp, terminalid AS terminal_id, phone AS customer_phone,
    txntypecode AS txn_type_id, amt AS transaction_amount, fee AS fee_charged, days_late
FROM sound ANTI JOIN (FROM sound WHERE days_late = 0) USING (transaction_date, txid)
WHERE days_late BETWEEN 1 AND 7
QUALIFY row_number() OVER (
    PARTITION BY transaction_date, txid ORDER BY ts, terminalid, phone, txntypecode, amt, fee, days_late
) = 1
