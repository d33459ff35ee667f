WITH responses AS (
    SELECT DISTINCT node_id, sample_ts AS response_ts
    FROM response_samples
    WHERE node_id IS NOT NULL AND sample_ts IS NOT NULL
),
loads AS (
    SELECT node_id, sample_ts AS cpu_ts, max(avg_load) FILTER (isfinite(avg_load)) AS avg_load
    FROM cpu_samples
    GROUP BY 1, 2
)
SELECT DISTINCT ON (r.node_id, response_ts)
    r.node_id, response_ts, cpu_ts, avg_load,
    count(cpu_ts) OVER (PARTITION BY r.node_id, response_ts) AS candidates
FROM responses r
LEFT JOIN loads c
    ON c.node_id = r.node_id AND abs(epoch_us(cpu_ts) - epoch_us(response_ts)) <= 149000000
ORDER BY abs(epoch_us(cpu_ts) - epoch_us(response_ts)), cpu_ts
