SELECT
    customer_name,
    time_bucket(INTERVAL 300 SECOND, sample_ts - INTERVAL 1 MICROSECOND) + INTERVAL 300 SECOND
        AS window_end,
    count(*) AS samples,
    count(DISTINCT node_id) AS reporting_nodes,
    count(DISTINCT node_id) FILTER (isfinite(availability) AND availability < 1) AS down_nodes,
    avg(avg_response_time) FILTER (isfinite(avg_response_time)) AS avg_response_time
FROM (SELECT DISTINCT * FROM response_samples) JOIN node_properties USING (node_id)
WHERE sample_ts IS NOT NULL AND customer_name IS NOT NULL
GROUP BY 1, 2
