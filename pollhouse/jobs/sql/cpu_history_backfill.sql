WITH runs AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2024-03-11 22:00:00', TIMESTAMP '2024-03-12 01:00:00', INTERVAL 300 SECOND
    )) AS run
),
newest AS (
    SELECT run, s.*
    FROM cpu_samples s
    JOIN node_properties USING (node_id)
    JOIN runs ON sample_ts > run - INTERVAL 360 SECOND AND sample_ts <= run
    WHERE customer_name = 'AZUL'
    QUALIFY rank() OVER (PARTITION BY run, s.node_id ORDER BY sample_ts DESC) = 1
)
SELECT
    node_id AS nodo_id,
    sample_ts AS fecha_origen,
    TRY_CAST(trunc(min_load) AS BIGINT) AS min_load,
    TRY_CAST(trunc(max_load) AS BIGINT) AS max_load,
    TRY_CAST(trunc(avg_load) AS BIGINT) AS avg_load_cpu,
    TRY_CAST(trunc(total_memory) AS BIGINT) AS total_memory,
    if(isfinite(min_memory_used), min_memory_used, NULL) AS min_memory_used,
    if(isfinite(max_memory_used), max_memory_used, NULL) AS max_memory_used,
    if(isfinite(avg_memory_used), avg_memory_used, NULL) AS avg_memory_used,
    if(isfinite(percent_memory_used), percent_memory_used, NULL) AS porcent_memory_used,
    if(isfinite(weight), weight, NULL) AS weight,
    run AS fecha_creacion
FROM newest
UNION ALL
SELECT node_id, run, 0, 0, 0, 0, 0, 0, 0, 0, 0, run
FROM node_catalog c, runs
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.node_id = c.node_id AND n.run = runs.run)
