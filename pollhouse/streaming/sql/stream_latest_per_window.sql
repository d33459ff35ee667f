WITH candidates AS (
    SELECT
        time_bucket(INTERVAL 300 SECOND, sample_ts) + to_seconds(300 * unnest([0, 1, 2]))
            AS window_end,
        node_id,
        interface_id,
        sample_ts,
        if(isfinite(in_avg_bps), in_avg_bps, NULL) AS in_avg_bps,
        if(isfinite(out_avg_bps), out_avg_bps, NULL) AS out_avg_bps
    FROM traffic_samples
    WHERE node_id IS NOT NULL AND interface_id IS NOT NULL
)
SELECT * FROM candidates
WHERE sample_ts > window_end - INTERVAL 360 SECOND AND sample_ts <= window_end
QUALIFY rank() OVER (PARTITION BY window_end, node_id, interface_id ORDER BY sample_ts DESC) = 1
