SELECT terminalid AS terminal_id, time_bucket(INTERVAL 10 MINUTES, ts) - to_minutes(earlier) AS period_start,
    count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM parsed)
WHERE status IN ('SUCCESS', 'FAILED') AND terminalid IS NOT NULL AND ts::DATE = batch_date
GROUP BY ALL HAVING attempts >= 5 AND failures * 5 >= attempts * 4
