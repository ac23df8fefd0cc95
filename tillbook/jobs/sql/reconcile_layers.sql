SELECT batch_date, terminalid AS terminal_id, count(*) AS landing_rows,
    count(*) FILTER (outcome = 'NOT_SUCCESS') AS not_success_rows,
    count(*) FILTER (outcome = 'INVALID') AS invalid_rows,
    count(*) FILTER (outcome = 'NON_FINANCIAL') AS non_financial_rows,
    count(*) FILTER (outcome = 'DUPLICATE') AS duplicate_rows,
    count(*) FILTER (outcome = 'LOADED') AS loaded_rows,
    coalesce(sum(amt), 0) AS landing_amount,
    coalesce(sum(amt) FILTER (outcome = 'LOADED'), 0) AS loaded_amount,
    coalesce(sum(amt) FILTER (outcome IN ('INVALID', 'DUPLICATE')), 0) AS rejected_amount,
    coalesce(sum(amt) FILTER (outcome IN ('NOT_SUCCESS', 'NON_FINANCIAL')), 0) AS filtered_amount
FROM judged GROUP BY ALL
