SELECT
    (sample_ts - INTERVAL 6 HOUR)::DATE AS local_date,
    CASE grouping(customer_name, s.node_id) WHEN 0 THEN 'node' WHEN 1 THEN 'tenant' ELSE 'all' END
        AS level,
    customer_name,
    s.node_id,
    count(*) AS samples,
    count(DISTINCT interface_id) AS interfaces,
    sum(if(isfinite(in_total_bytes), in_total_bytes, 0)) AS in_bytes,
    sum(if(isfinite(out_total_bytes), out_total_bytes, 0)) AS out_bytes
FROM (SELECT DISTINCT * FROM traffic_samples) s LEFT JOIN node_properties USING (node_id)
WHERE s.node_id IS NOT NULL AND interface_id IS NOT NULL AND sample_ts IS NOT NULL
GROUP BY local_date, ROLLUP (customer_name, s.node_id)
