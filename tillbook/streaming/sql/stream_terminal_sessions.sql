WITH gaps AS (
    SELECT *, epoch(ts - lag(ts) OVER (PARTITION BY terminalid ORDER BY ts)) > 900 AS starts_anew
    FROM parsed WHERE terminalid IS NOT NULL AND ts::DATE = batch_date
)
SELECT terminalid AS terminal_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS attempts,
    count(*) FILTER (status = 'FAILED') AS failures
FROM (SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY terminalid ORDER BY ts) AS spell FROM gaps)
GROUP BY terminalid, spell
