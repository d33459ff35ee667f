SELECT DISTINCT ON (interface_id)
    interface_id,
    node_id,
    sample_ts,
    if(isfinite(in_avg_bps), in_avg_bps, NULL) AS in_avg_bps,
    if(isfinite(out_avg_bps), out_avg_bps, NULL) AS out_avg_bps,
    min(sample_ts) OVER (PARTITION BY interface_id) AS first_seen,
    count(*) OVER (PARTITION BY interface_id) AS samples_seen
FROM traffic_samples
WHERE interface_id IS NOT NULL AND sample_ts IS NOT NULL
ORDER BY sample_ts DESC, node_id DESC NULLS LAST, 4 DESC NULLS LAST, 5 DESC NULLS LAST
