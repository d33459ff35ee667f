WITH RECURSIVE points AS (
    SELECT DISTINCT node_id, sample_ts, avg_response_time AS ms
    FROM response_samples
    WHERE node_id IS NOT NULL AND sample_ts IS NOT NULL AND isfinite(ms) AND ms >= 0
),
passes AS (
    SELECT node_id, 0 AS pass, count(*) AS total, list(ms) AS remaining FROM points GROUP BY node_id
    UNION ALL
    SELECT node_id, pass + 1, total, [x FOR x IN remaining IF abs(x - mean) <= reach] AS fewer
    FROM (
        SELECT *, list_avg(remaining) AS mean, 3 * list_stddev_pop(remaining) + 0.001 AS reach
        FROM passes
    )
    WHERE len(fewer) < len(remaining)
)
SELECT DISTINCT ON (node_id)
    node_id,
    len(remaining) AS kept,
    total - kept AS discarded,
    pass AS rounds,
    list_avg(remaining) AS baseline_ms,
    if(list_stddev_pop(remaining) < 1e-6, 0, list_stddev_pop(remaining)) AS deviation_ms
FROM passes
ORDER BY node_id, pass DESC
