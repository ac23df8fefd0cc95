SELECT txid, createdat, terminalid, custphone, txntypecode, amount, fee_charged, status, source_file, batch_date,
    reasons, outcome
FROM judged
