WITH samples AS (
    SELECT 'cpu' AS feed, node_id, node_id AS entity, sample_ts FROM cpu_samples
    UNION ALL SELECT 'response', node_id, node_id, sample_ts FROM response_samples
    UNION ALL SELECT 'traffic', node_id, interface_id, sample_ts FROM traffic_samples
    UNION ALL SELECT 'errors', node_id, interface_id, sample_ts FROM error_samples
)
SELECT
    feed,
    customer_name,
    count(DISTINCT (node_id, entity)) AS entities,
    count(DISTINCT (node_id, entity)) FILTER (
        sample_ts > TIMESTAMP '2024-03-12 00:54:00' AND sample_ts <= TIMESTAMP '2024-03-12 01:00:00'
    ) AS reporting,
    count(DISTINCT (node_id, entity)) FILTER (sample_ts > TIMESTAMP '2024-03-12 01:06:00')
        AS clock_ahead,
    max(sample_ts) FILTER (sample_ts <= TIMESTAMP '2024-03-12 01:00:00') AS last_seen
FROM samples LEFT JOIN node_properties USING (node_id)
WHERE node_id IS NOT NULL AND entity IS NOT NULL AND sample_ts IS NOT NULL
GROUP BY ALL
