WITH staged AS (
    SELECT *, count(txid) OVER (PARTITION BY batch_date, txid) AS copies FROM screened WHERE status = 'SUCCESS'
), wide AS (
    SELECT batch_date, source_file, count(*) AS checked_rows, count(*) - count(txid) AS id_present,
        count(*) - count(terminalid) AS terminal_present, count(*) - count(custphone) AS phone_present,
        count(*) FILTER (contains(reasons, 'UNKNOWN_TXN_TYPE')) AS type_known,
        count(*) FILTER (ts::DATE IS DISTINCT FROM batch_date) AS time_on_date,
        count(*) FILTER (amt IS NULL OR amt <= 0) AS amount_positive,
        count(*) FILTER (fee IS NULL OR fee < 0 OR fee > 1000) AS fee_in_range,
        count(*) FILTER (copies > 1) AS id_unique
    FROM staged GROUP BY 1, 2
)
SELECT batch_date, source_file, rule, checked_rows, failed_rows, failed_rows / checked_rows AS failed_share,
    failed_rows * 20 > checked_rows AS alert
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (batch_date, source_file, checked_rows)) INTO NAME rule VALUE failed_rows)
