WITH states AS (
    SELECT node_id, sample_ts, min(availability) < 1 AS down
    FROM response_samples
    WHERE node_id IS NOT NULL AND sample_ts IS NOT NULL AND isfinite(availability)
    GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        sum(if(down, 0, 1)) OVER in_time AS ups_so_far,
        lead(sample_ts) OVER in_time AS next_time
    FROM states
    WINDOW in_time AS (PARTITION BY node_id ORDER BY sample_ts)
)
SELECT
    node_id,
    min(sample_ts) AS started,
    max(sample_ts) AS last_down,
    last(next_time ORDER BY sample_ts) AS recovered,
    count(*) AS down_samples,
    (epoch_us(recovered) - epoch_us(started)) // 1000000 AS duration_seconds
FROM numbered
WHERE down
GROUP BY node_id, ups_so_far
