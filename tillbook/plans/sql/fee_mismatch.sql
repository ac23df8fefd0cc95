SELECT batch_date, txid, terminalid, txntypecode, amt AS transaction_amount, fee AS fee_charged,
    round(CASE txntypecode WHEN 101 THEN least(amt * 0.005, 500) WHEN 102 THEN least(amt * 0.01, 1000)
        WHEN 103 THEN 100 ELSE 0 END, 2)::DECIMAL(18, 2) AS expected_fee,
    (fee - expected_fee)::DECIMAL(18, 2) AS difference
FROM parsed SEMI JOIN dim_transaction_types ON txntypecode = txn_type_id
WHERE status = 'SUCCESS' AND amt > 0 AND (fee IS NULL OR abs(difference) > 0.01)
