WITH peaks AS (
    SELECT
        customer_name, date_trunc('hour', sample_ts) AS hour_start, node_id, interface_id,
        max(bps) AS peak_bps
    FROM (SELECT *, unnest([in_max_bps, out_max_bps]) AS bps FROM traffic_samples)
    JOIN node_properties USING (node_id)
    WHERE isfinite(bps)
        AND interface_id IS NOT NULL AND sample_ts IS NOT NULL AND customer_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_name,
    hour_start,
    row_number() OVER (
        PARTITION BY customer_name, hour_start ORDER BY peak_bps DESC, interface_id, node_id
    )::INTEGER AS position,
    node_id,
    interface_id,
    peak_bps
FROM peaks
QUALIFY position <= 10
