WITH times AS (
    SELECT
        interface_id,
        sample_ts,
        coalesce(max(weight) FILTER (isfinite(weight) AND weight > 0), 0) AS coverage
    FROM traffic_samples
    WHERE interface_id IS NOT NULL AND sample_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    interface_id,
    lag(sample_ts) OVER in_time AS last_seen,
    sample_ts AS next_seen,
    (epoch_us(sample_ts) - epoch_us(lag(sample_ts) OVER in_time)) / 1e6 - coverage
        AS uncovered_seconds
FROM times
WINDOW in_time AS (PARTITION BY interface_id ORDER BY sample_ts)
QUALIFY uncovered_seconds > 360
