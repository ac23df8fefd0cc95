WITH tries AS (
    SELECT * FROM parsed
    WHERE terminalid IS NOT NULL AND phone IS NOT NULL AND txntypecode IS NOT NULL AND amt > 0 AND ts::DATE = batch_date
), failing AS (
    SELECT terminalid, phone, txntypecode, amt, ts, count(*) AS failures FROM tries WHERE status = 'FAILED' GROUP BY ALL
)
SELECT f.terminalid AS terminal_id, f.phone AS customer_phone, f.txntypecode AS txn_type_id,
    f.amt AS transaction_amount, f.ts AS failed_at, failures, min(s.ts) AS recovered_at,
    epoch(recovered_at - f.ts)::BIGINT AS wait_seconds
FROM failing f LEFT JOIN (FROM tries WHERE status = 'SUCCESS') s
ON s.terminalid = f.terminalid AND s.phone = f.phone AND s.txntypecode = f.txntypecode AND s.amt = f.amt
    AND s.ts BETWEEN f.ts AND f.ts + INTERVAL 600 SECONDS
GROUP BY 1, 2, 3, 4, 5, 6
