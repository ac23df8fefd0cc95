SELECT *, row_number() OVER (PARTITION BY region, hour_start::DATE ORDER BY attempts DESC, hour_start) = 1 AS is_peak
FROM (
    SELECT date_trunc('hour', ts) AS hour_start, region, count(*) AS attempts,
        count(*) FILTER (status = 'FAILED') AS failures, count(DISTINCT terminalid) AS terminals
    FROM parsed LEFT JOIN holder ON terminalid = terminal_id WHERE ts::DATE = batch_date GROUP BY ALL
)
