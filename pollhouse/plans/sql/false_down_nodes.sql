WITH candidates AS (
    SELECT
        s.*,
        time_bucket(INTERVAL 240 SECOND, sample_ts) + to_seconds(240 * unnest([0, 1, 2])) AS run
    FROM response_samples s
    JOIN node_properties USING (node_id)
    SEMI JOIN node_catalog USING (node_id)
    WHERE customer_name = 'AZUL'
),
newest AS (
    SELECT * FROM candidates
    WHERE sample_ts > run - INTERVAL 360 SECOND AND sample_ts <= run
    QUALIFY rank() OVER (PARTITION BY node_id, run ORDER BY sample_ts DESC) = 1
),
responding AS (
    SELECT DISTINCT node_id, run, NOT EXISTS (
        SELECT 1 FROM cpu_samples c
        WHERE c.node_id = r.node_id
            AND abs(epoch_us(c.sample_ts) - epoch_us(r.sample_ts)) <= 149000000
    ) AS falsely_down
    FROM newest r
    WHERE isfinite(availability) AND availability >= 1
)
SELECT
    node_id,
    count(*) AS responding_runs,
    count(*) FILTER (falsely_down) AS false_down_runs,
    min(run) FILTER (falsely_down) AS first_run,
    max(run) FILTER (falsely_down) AS last_run
FROM responding
GROUP BY node_id
HAVING bool_or(falsely_down)
