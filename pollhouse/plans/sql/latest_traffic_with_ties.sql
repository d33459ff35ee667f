SELECT
    node_id,
    interface_id,
    sample_ts,
    if(isfinite(in_avg_bps), in_avg_bps, NULL) AS in_avg_bps,
    if(isfinite(out_avg_bps), out_avg_bps, NULL) AS out_avg_bps,
    if(isfinite(in_total_bytes), in_total_bytes, NULL) AS in_total_bytes,
    if(isfinite(out_total_bytes), out_total_bytes, NULL) AS out_total_bytes,
    count(*) OVER (PARTITION BY node_id, interface_id, sample_ts) AS tied_rows
FROM traffic_samples
WHERE node_id IS NOT NULL AND interface_id IS NOT NULL
QUALIFY sample_ts = max(sample_ts) OVER (PARTITION BY node_id, interface_id)
