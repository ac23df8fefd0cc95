SELECT txid, createdat, terminalid, custphone, txntypecode, amount, fee_charged, status, source_file, batch_date,
    if(outcome = 'DUPLICATE', 'DUPLICATE_TXID', reasons) AS reject_reasons
FROM judged WHERE outcome IN ('INVALID', 'DUPLICATE')
