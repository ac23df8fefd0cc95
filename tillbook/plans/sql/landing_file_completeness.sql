WITH days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date FROM uploaded
), expected AS (
    SELECT gateway, unnest((SELECT list(batch_date) FROM days)) AS batch_date
    FROM (SELECT DISTINCT gateway FROM landing_lines)
)
SELECT gateway, batch_date, count(DISTINCT file_name) AS file_count,
    count(DISTINCT file_name || uploaded_at::VARCHAR) - file_count AS replaced_uploads,
    count(*) FILTER (latest AND line_no > 1) AS data_lines, max(uploaded_at) AS last_upload,
    if(count(*) FILTER (length(file_name) = 16) > 0, '', concat_ws(',',
        if(count(*) FILTER (file_name[13:14] = '_1') = 0, '1', NULL),
        if(count(*) FILTER (file_name[13:14] = '_2') = 0, '2', NULL),
        if(count(*) FILTER (file_name[13:14] = '_3') = 0, '3', NULL))) AS missing_files,
    missing_files = '' AS complete
FROM expected LEFT JOIN uploaded USING (gateway, batch_date)
GROUP BY gateway, batch_date
