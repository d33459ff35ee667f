SELECT
    node_id,
    (sample_ts - INTERVAL 6 HOUR)::DATE AS local_date,
    customer_name,
    count(*) AS samples,
    count(*) FILTER (s.availability < 1) AS down_samples,
    sum(weight) AS covered_seconds,
    sum(s.availability * weight) / sum(weight) AS availability,
    sum(s.avg_response_time * weight) FILTER (isfinite(s.avg_response_time))
        / sum(weight) FILTER (isfinite(s.avg_response_time)) AS avg_response_time
FROM (SELECT DISTINCT * FROM response_samples) s LEFT JOIN node_properties USING (node_id)
WHERE node_id IS NOT NULL
    AND sample_ts IS NOT NULL
    AND isfinite(s.availability) AND s.availability BETWEEN 0 AND 100
    AND isfinite(weight) AND weight > 0
GROUP BY 1, 2, 3
