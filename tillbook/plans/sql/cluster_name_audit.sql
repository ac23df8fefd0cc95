-- Unicode upper-cases ß to SS, which DuckDB's upper() does not.
WITH named AS (
    SELECT *,
        'Cluster_' || left(regexp_replace(upper(replace(lga, 'ß', 'ss')), '[ /-]', '', 'g'), 6) AS expected_cluster
    FROM dim_geography
)
SELECT * FROM (
    SELECT geo_id, lga, state, location_cluster, expected_cluster,
        location_cluster IS DISTINCT FROM expected_cluster AS misnamed,
        (SELECT count(*) FROM named o WHERE o.expected_cluster = n.expected_cluster AND o.geo_id <> n.geo_id)
            AS other_areas,
        (SELECT count(*) FROM dim_agents a WHERE a.geo_id = n.geo_id) AS agent_count
    FROM named n
) WHERE misnamed OR other_areas > 0
