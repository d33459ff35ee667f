SELECT
    interface_id,
    sample_ts,
    count(*) AS row_count,
    count(DISTINCT t) AS variants,
    count(DISTINCT node_id) AS node_count,
    CASE WHEN variants = 1 THEN 'copy' WHEN node_count > 1 THEN 'two_nodes' ELSE 'conflict' END
        AS kind
FROM traffic_samples t
WHERE interface_id IS NOT NULL AND sample_ts IS NOT NULL
GROUP BY interface_id, sample_ts
HAVING count(*) > 1
