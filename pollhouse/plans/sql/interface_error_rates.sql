WITH carried AS (
    SELECT
        interface_id,
        date_trunc('hour', sample_ts) AS hour_start,
        sum(if(isfinite(in_total_pkts), in_total_pkts, 0))
            + sum(if(isfinite(out_total_pkts), out_total_pkts, 0)) AS packets
    FROM (SELECT DISTINCT * FROM traffic_samples)
    WHERE interface_id IS NOT NULL AND sample_ts IS NOT NULL
    GROUP BY 1, 2
),
faults AS (
    SELECT
        interface_id,
        date_trunc('hour', sample_ts) AS hour_start,
        sum(if(isfinite(in_errors), in_errors, 0))
            + sum(if(isfinite(out_errors), out_errors, 0)) AS errors,
        sum(if(isfinite(in_discards), in_discards, 0))
            + sum(if(isfinite(out_discards), out_discards, 0)) AS discards
    FROM (SELECT DISTINCT * FROM error_samples)
    WHERE interface_id IS NOT NULL AND sample_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    interface_id,
    hour_start,
    packets,
    errors,
    discards,
    if(packets > 0, errors * 1e6 / packets, NULL) AS errors_per_million,
    if(packets > 0, discards * 1e6 / packets, NULL) AS discards_per_million
FROM carried FULL JOIN faults USING (interface_id, hour_start)
