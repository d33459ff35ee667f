WITH samples AS (
    SELECT 'cpu' AS feed, * FROM cpu_samples
    UNION ALL BY NAME SELECT 'response' AS feed, * FROM response_samples
    UNION ALL BY NAME SELECT 'traffic' AS feed, * FROM traffic_samples
    UNION ALL BY NAME SELECT 'errors' AS feed, * FROM error_samples
)
SELECT
    feed,
    strftime(sample_ts, '%Y-%m-%d') AS sample_date,
    node_id,
    interface_id,
    sample_ts,
    if(isfinite(avg_load), avg_load, NULL) AS avg_load,
    if(isfinite(availability), availability, NULL) AS availability,
    if(isfinite(avg_response_time), avg_response_time, NULL) AS avg_response_time,
    if(isfinite(in_avg_bps), in_avg_bps, NULL) AS in_avg_bps,
    if(isfinite(out_avg_bps), out_avg_bps, NULL) AS out_avg_bps,
    if(isfinite(in_errors), in_errors, NULL) AS in_errors,
    if(isfinite(out_errors), out_errors, NULL) AS out_errors,
    if(isfinite(weight), weight, NULL) AS weight
FROM samples
