SELECT terminalid AS terminal_id, agent_id, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
    failures / attempts AS failure_rate, count(DISTINCT batch_date) FILTER (status = 'FAILED') AS failure_days,
    attempts >= 20 AND 2 * failures >= attempts AS failing
FROM raw LEFT JOIN holder ON terminalid = holder.terminal_id
WHERE status IN ('SUCCESS', 'FAILED') AND terminalid IS NOT NULL GROUP BY 1, 2
