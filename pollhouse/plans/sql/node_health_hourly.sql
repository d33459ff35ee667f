WITH samples AS (
    SELECT 'cpu' AS feed, * FROM cpu_samples
    UNION ALL BY NAME SELECT 'response' AS feed, * FROM response_samples
    UNION ALL BY NAME SELECT 'traffic' AS feed, * FROM traffic_samples
    UNION ALL BY NAME SELECT 'errors' AS feed, * FROM error_samples
)
SELECT
    node_id,
    date_trunc('hour', sample_ts) AS hour_start,
    count(DISTINCT feed)::INTEGER AS feeds_reporting,
    node_id IN (SELECT node_id FROM node_catalog) AS catalogued,
    min(availability) FILTER (isfinite(availability)) AS min_availability,
    max(max_response_time) FILTER (isfinite(max_response_time)) AS max_response_time,
    max(max_load) FILTER (isfinite(max_load)) AS max_load,
    greatest(
        max(in_max_bps) FILTER (isfinite(in_max_bps)),
        max(out_max_bps) FILTER (isfinite(out_max_bps))
    ) AS peak_bps,
    count(DISTINCT interface_id) FILTER (
        isfinite(in_errors) AND in_errors > 0 OR isfinite(out_errors) AND out_errors > 0
    ) AS interfaces_with_errors
FROM samples
WHERE node_id IS NOT NULL AND sample_ts IS NOT NULL
GROUP BY 1, 2
