WITH readings AS (
    SELECT DISTINCT
        node_id,
        (epoch_us(sample_ts) - epoch_us(TIMESTAMP '2024-03-12 01:00:00')) / 3.6e9 AS x,
        percent_memory_used AS y
    FROM cpu_samples
    WHERE node_id IS NOT NULL AND sample_ts IS NOT NULL AND isfinite(y) AND y BETWEEN 0 AND 100
),
trends AS (
    SELECT node_id, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS level
    FROM readings
    GROUP BY node_id
    HAVING count(DISTINCT x) >= 3
)
SELECT
    node_id,
    points,
    if(abs(slope) < 1e-6, 0, slope) AS percent_per_hour,
    level AS percent_now,
    if(slope > 0.01, greatest((100 - level) / slope, 0), NULL) AS hours_to_full
FROM trends
