SELECT level, transaction_date, state, if(level = 'cluster', location_cluster, NULL) AS location_cluster,
    count(*) AS txn_count, coalesce(sum(paid_out), 0) AS cash_out, coalesce(sum(paid_in), 0) AS cash_in,
    cash_out - cash_in AS net_payout
FROM (SELECT *, unnest(['cluster', 'state']) AS level FROM fact)
GROUP BY 1, 2, 3, 4
