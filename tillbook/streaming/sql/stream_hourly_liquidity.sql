SELECT date_trunc('hour', ts) AS hour_start, state, count(*) AS txn_count,
    coalesce(sum(amt) FILTER (direction = 'OUT'), 0) AS cash_out,
    coalesce(sum(amt) FILTER (direction = 'IN'), 0) AS cash_in
FROM screened LEFT JOIN holder ON terminalid = terminal_id
WHERE status = 'SUCCESS' AND amt > 0 AND is_financial AND batch_date - ts::DATE BETWEEN 0 AND 2 GROUP BY ALL
