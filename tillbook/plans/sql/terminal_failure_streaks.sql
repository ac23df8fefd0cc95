SELECT terminalid AS terminal_id, min(ts) AS started_at, max(ts) FILTER (status = 'FAILED') AS ended_at,
    count(*) FILTER (status = 'FAILED') AS failures, max(ts) FILTER (status = 'SUCCESS') AS recovered_at
FROM (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (
        PARTITION BY terminalid ORDER BY ts, status ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS successes_before
    FROM parsed WHERE status IN ('SUCCESS', 'FAILED') AND terminalid IS NOT NULL AND ts::DATE = batch_date
)
GROUP BY terminalid, successes_before HAVING failures >= 5
