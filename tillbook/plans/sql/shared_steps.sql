WITH RECURSIVE raw AS (
    SELECT nullif(txid, '') AS txid, nullif(createdat, '') AS createdat, nullif(terminalid, '') AS terminalid,
        nullif(custphone, '') AS custphone, txntypecode, nullif(amount, '') AS amount,
        nullif(fee_charged, '') AS fee_charged, nullif(status, '') AS status, source_file, batch_date
    FROM landing_transactions
), parsed AS (
    SELECT *,
        CASE WHEN strftime(try_strptime(createdat, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = createdat
            AND regexp_matches(createdat, '^[0-9]{4}-') AND createdat NOT LIKE '0000%'
            THEN try_cast(createdat AS TIMESTAMP) END AS ts,
        regexp_replace(custphone, '\.0$', '') AS phone,
        CASE WHEN regexp_full_match(amount, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
            THEN try_cast(amount AS DECIMAL(18, 2)) END AS amt,
        CASE WHEN regexp_full_match(fee_charged, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
            THEN try_cast(fee_charged AS DECIMAL(18, 2)) END AS fee
    FROM raw
), screened AS (
    SELECT p.*, t.is_financial, t.txn_name, t.direction, concat_ws(',',
        CASE WHEN amt IS NULL THEN 'BAD_AMOUNT' END,
        CASE WHEN ts IS NULL THEN 'BAD_TIMESTAMP' END,
        CASE WHEN custphone IS NULL THEN 'MISSING_PHONE' END,
        CASE WHEN terminalid IS NULL THEN 'MISSING_TERMINAL' END,
        CASE WHEN txid IS NULL THEN 'MISSING_TXID' END,
        CASE WHEN amt <= 0 THEN 'NON_POSITIVE_AMOUNT' END,
        CASE WHEN ts::DATE <> batch_date THEN 'OUT_OF_BATCH' END,
        CASE WHEN t.txn_type_id IS NULL THEN 'UNKNOWN_TXN_TYPE' END) AS reasons,
        CASE WHEN status IS DISTINCT FROM 'SUCCESS' THEN 'NOT_SUCCESS' WHEN reasons <> '' THEN 'INVALID'
            WHEN is_financial IS NOT TRUE THEN 'NON_FINANCIAL' END AS fault
    FROM parsed p LEFT JOIN dim_transaction_types t ON txntypecode = txn_type_id
), judged AS (
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY batch_date, txid, fault
        ORDER BY ts, terminalid, phone, txntypecode, amt, fee, custphone, amount, fee_charged, source_file
    ) = 1 THEN 'LOADED' ELSE 'DUPLICATE' END) AS outcome
    FROM screened
), holder AS (
    SELECT * FROM dim_agents LEFT JOIN dim_geography USING (geo_id)
    QUALIFY agent_id = min(agent_id) OVER (PARTITION BY terminal_id)
), phone_owner AS (
    SELECT * FROM dim_customers QUALIFY customer_id = min(customer_id) OVER (PARTITION BY customer_phone)
), clean AS (
    SELECT txid AS transaction_id, ts AS transaction_timestamp, agent_name, terminalid AS terminal_id,
        location_cluster, state, phone AS customer_phone, coalesce(kyc_status, 'UNREGISTERED') AS kyc_status,
        txn_name AS transaction_name, direction, amt AS transaction_amount, fee AS fee_charged,
        (fee * 0.70)::DECIMAL(18, 4) AS agent_commission, batch_date AS transaction_date
    FROM judged
    LEFT JOIN holder ON terminalid = holder.terminal_id
    LEFT JOIN phone_owner ON phone = phone_owner.customer_phone
    WHERE outcome = 'LOADED'
), unvalidated AS (
    SELECT txid AS transaction_id, ts AS transaction_timestamp, agent_name, terminalid AS terminal_id,
        location_cluster, state, phone AS customer_phone, coalesce(kyc_status, 'UNREGISTERED') AS kyc_status,
        txn_name AS transaction_name, direction, amt AS transaction_amount, fee AS fee_charged,
        (fee * 0.70)::DECIMAL(18, 4) AS agent_commission, batch_date
    FROM screened
    LEFT JOIN (dim_agents LEFT JOIN dim_geography USING (geo_id)) ON terminalid = dim_agents.terminal_id
    LEFT JOIN dim_customers ON phone = dim_customers.customer_phone
    WHERE status = 'SUCCESS'
), fact AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS transaction_month,
        CASE WHEN direction = 'OUT' THEN transaction_amount END AS paid_out,
        CASE WHEN direction = 'IN' THEN transaction_amount END AS paid_in,
        kyc_status IS DISTINCT FROM 'APPROVED' AS unverified,
        transaction_timestamp::DATE = transaction_date AS timely
    FROM fact_daily_transactions
), fact_calendar AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS day
    FROM fact_daily_transactions
), uploaded AS (
    SELECT *, uploaded_at = max(uploaded_at) OVER (PARTITION BY gateway, file_name) AS latest,
        CASE WHEN regexp_full_match(file_name, 'lnd_[0-9]{8}(_[1-3])?\.csv')
            THEN try_strptime(file_name[5:12], '%Y%m%d')::DATE END AS batch_date
    FROM landing_lines
), upload_headers AS (
    SELECT gateway, file_name, uploaded_at, batch_date, latest,
        uploaded_at = min(uploaded_at) OVER (PARTITION BY gateway, file_name) AS earliest,
        max(regexp_replace(line, '\r$', '')) FILTER (line_no = 1 AND regexp_full_match(
            line, 'txn?id,createdat,terminalid,custphone,txntypecode,amount,fee_charged,status\r?')) AS header
    FROM uploaded WHERE batch_date IS NOT NULL GROUP BY gateway, file_name, uploaded_at, batch_date, latest
), upload_cells AS (
    SELECT gateway, file_name, batch_date, earliest, latest, [
        nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(body || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS cells
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS body FROM landing_lines)
    JOIN upload_headers USING (gateway, file_name, uploaded_at)
    WHERE body <> header AND regexp_full_match(body || ',', '(?:(?:(?:"[^"]*")+|[^",][^,]*)?,){8}')
), upload_payments AS (
    SELECT gateway, batch_date, earliest, latest, cells[1] AS txid, try_strptime(cells[2], '%Y-%m-%d %H:%M:%S') AS ts,
        cells[3] AS terminalid, regexp_replace(cells[4], '\.0$', '') AS phone, txn_type_id, txn_name, direction,
        try_cast(regexp_extract(cells[6], '^-?[0-9]{1,12}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS amt,
        try_cast(regexp_extract(cells[7], '^-?[0-9]{1,12}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS fee
    FROM upload_cells JOIN dim_transaction_types ON try_cast(regexp_extract(cells[5], '^[0-9]+$') AS BIGINT) = txn_type_id
    WHERE cells[8] = 'SUCCESS' AND is_financial AND txid || terminalid || phone IS NOT NULL AND amt > 0
        AND strftime(ts, '%Y-%m-%d %H:%M:%S') = cells[2] AND ts::DATE = batch_date
), sound_rows AS (
    SELECT *, ts::DATE AS own_date FROM screened
    WHERE status = 'SUCCESS' AND is_financial AND reasons IN ('', 'OUT_OF_BATCH')
), late_payments AS (
    SELECT txid AS transaction_id, ts AS transaction_timestamp, agent_name, terminalid AS terminal_id,
        location_cluster, state, phone AS customer_phone, coalesce(kyc_status, 'UNREGISTERED') AS kyc_status,
        txn_name AS transaction_name, direction, amt AS transaction_amount, fee AS fee_charged,
        fee * 0.70 AS agent_commission, own_date AS transaction_date
    FROM sound_rows ANTI JOIN (FROM sound_rows WHERE own_date = batch_date) USING (own_date, txid)
    LEFT JOIN holder ON terminalid = holder.terminal_id
    LEFT JOIN phone_owner ON phone = phone_owner.customer_phone
    WHERE batch_date - own_date BETWEEN 1 AND 7
    QUALIFY row_number() OVER (PARTITION BY own_date, txid ORDER BY ts, terminalid, phone, txntypecode, amt, fee) = 1
)
