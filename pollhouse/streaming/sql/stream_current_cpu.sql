WITH samples AS (
    SELECT
        node_id AS nodo_id,
        sample_ts AS fecha_origen,
        if(isfinite(avg_load), avg_load, NULL) AS avg_load,
        if(isfinite(percent_memory_used), percent_memory_used, NULL) AS percent_memory_used
    FROM cpu_samples
    WHERE node_id IS NOT NULL AND sample_ts IS NOT NULL
)
SELECT DISTINCT ON (nodo_id) *
FROM samples
ORDER BY fecha_origen DESC, avg_load DESC NULLS LAST, percent_memory_used DESC NULLS LAST
