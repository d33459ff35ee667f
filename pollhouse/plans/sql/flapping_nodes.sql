WITH states AS (
    SELECT node_id, sample_ts, min(availability) < 1 AS down
    FROM response_samples
    WHERE node_id IS NOT NULL AND sample_ts IS NOT NULL AND isfinite(availability)
    GROUP BY ALL
),
switches AS (
    SELECT node_id, sample_ts FROM states
    QUALIFY down <> lag(down) OVER (PARTITION BY node_id ORDER BY sample_ts)
),
counted AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY node_id ORDER BY epoch_us(sample_ts) RANGE 3599999999 PRECEDING
        ) AS recent
    FROM switches
)
SELECT
    node_id,
    count(*) AS total_switches,
    max(recent) AS peak_switches,
    first(sample_ts ORDER BY recent DESC, sample_ts) AS peak_time
FROM counted
GROUP BY node_id
HAVING max(recent) >= 4
