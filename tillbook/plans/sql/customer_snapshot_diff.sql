WITH pairs AS (
    SELECT snapshot_date AS newer, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS older
    FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots) QUALIFY older IS NOT NULL
), compared AS (
    SELECT newer, customer_id, older, o.kyc_status AS old_kyc_status, n.kyc_status AS new_kyc_status,
        CASE WHEN o.snapshot_date IS NULL THEN 'ADDED' WHEN n.snapshot_date IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
            AS change_type,
        concat_ws(',', if(o.account_type IS DISTINCT FROM n.account_type, 'account_type', NULL),
            if(o.customer_phone IS DISTINCT FROM n.customer_phone, 'customer_phone', NULL),
            if(o.kyc_status IS DISTINCT FROM n.kyc_status, 'kyc_status', NULL)) AS differing
    FROM (FROM customer_snapshots JOIN pairs ON snapshot_date = older) o
    FULL JOIN (FROM customer_snapshots JOIN pairs ON snapshot_date = newer) n USING (newer, older, customer_id)
)
SELECT newer AS snapshot_date, customer_id, older AS previous_date, change_type,
    if(change_type = 'CHANGED', differing, NULL) AS changed_columns, old_kyc_status, new_kyc_status
FROM compared WHERE change_type <> 'CHANGED' OR differing <> ''
