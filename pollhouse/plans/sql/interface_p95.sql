WITH samples AS (
    SELECT DISTINCT * FROM traffic_samples
    WHERE interface_id IS NOT NULL AND sample_ts IS NOT NULL AND isfinite(weight) AND weight > 0
),
inbound AS (
    SELECT interface_id, in_avg_bps AS bps
    FROM samples
    WHERE isfinite(in_avg_bps)
    QUALIFY 100 * sum(weight) OVER (PARTITION BY interface_id ORDER BY in_avg_bps)
        >= 95 * sum(weight) OVER (PARTITION BY interface_id)
),
outbound AS (
    SELECT interface_id, out_avg_bps AS bps
    FROM samples
    WHERE isfinite(out_avg_bps)
    QUALIFY 100 * sum(weight) OVER (PARTITION BY interface_id ORDER BY out_avg_bps)
        >= 95 * sum(weight) OVER (PARTITION BY interface_id)
),
percentiles AS (
    SELECT
        interface_id,
        count(*) AS samples,
        (SELECT min(bps) FROM inbound i WHERE i.interface_id = s.interface_id) AS in_p95_bps,
        (SELECT min(bps) FROM outbound o WHERE o.interface_id = s.interface_id) AS out_p95_bps
    FROM samples s
    GROUP BY interface_id
)
SELECT *, greatest(in_p95_bps, out_p95_bps) AS billable_bps FROM percentiles
