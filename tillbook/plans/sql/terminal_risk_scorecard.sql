WITH shares AS (
    SELECT terminalid AS terminal_id, count(*) AS row_count,
        count(*) FILTER (status = 'FAILED') / row_count AS failed_share,
        count(*) FILTER (amt IS NULL OR amt <= 0) / row_count AS bad_amount_share,
        count(*) FILTER (kyc_status IS DISTINCT FROM 'APPROVED') / row_count AS unverified_share
    FROM parsed LEFT JOIN phone_owner ON phone = customer_phone
    WHERE terminalid IS NOT NULL GROUP BY 1 HAVING row_count >= 20
)
SELECT *, rank() OVER (ORDER BY risk_points DESC) AS risk_rank FROM (
    SELECT *, rank() OVER (ORDER BY failed_share) + rank() OVER (ORDER BY bad_amount_share)
        + rank() OVER (ORDER BY unverified_share) - 3 AS risk_points
    FROM shares
)
