WITH staged AS (
    SELECT batch_date, if(outcome = 'DUPLICATE', 'DUPLICATE_TXID', reasons) AS listed,
        count(*) OVER (PARTITION BY batch_date) AS staged_rows
    FROM judged WHERE status = 'SUCCESS'
)
SELECT batch_date, reason, count(*) AS rejected_rows, count(*) FILTER (reason = listed) AS sole_reason_rows,
    count(*) / max(staged_rows) AS staged_share
FROM (SELECT *, unnest(string_split(listed, ',')) AS reason FROM staged WHERE listed <> '')
GROUP BY batch_date, reason
