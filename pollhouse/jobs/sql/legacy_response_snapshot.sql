WITH runs AS (SELECT TIMESTAMP '2024-03-12 01:00:00' AS run),
newest AS (
    SELECT run, s.*
    FROM response_samples s
    JOIN node_properties USING (node_id)
    JOIN runs ON sample_ts > run - INTERVAL 360 SECOND AND sample_ts <= run
    WHERE customer_name = 'AZUL'
    QUALIFY rank() OVER (PARTITION BY run, s.node_id ORDER BY sample_ts DESC) = 1
),
pairs AS (
    SELECT r.*, c AS cpu
    FROM newest r
    JOIN cpu_samples c
        ON c.node_id = r.node_id AND abs(epoch_us(c.sample_ts) - epoch_us(r.sample_ts)) <= 149000000
)
SELECT
    node_id AS nodo_id,
    sample_ts AS fecha_origen,
    cpu.sample_ts AS fecha_origen_cpu,
    TRY_CAST(trunc(min_response_time) AS BIGINT) AS min_response_time,
    TRY_CAST(trunc(max_response_time) AS BIGINT) AS max_response_time,
    TRY_CAST(trunc(avg_response_time) AS BIGINT) AS avg_response_time,
    TRY_CAST(trunc(percent_loss) AS BIGINT) AS porcent_loss,
    if(isfinite(availability), availability, NULL) AS availability,
    TRY_CAST(trunc(cpu.min_load) AS BIGINT) AS min_load,
    TRY_CAST(trunc(cpu.min_load) AS BIGINT) AS max_load,
    TRY_CAST(trunc(cpu.avg_load) AS BIGINT) AS avg_load_cpu,
    TRY_CAST(trunc(cpu.total_memory) AS BIGINT) AS total_memory,
    if(isfinite(cpu.min_memory_used), cpu.min_memory_used, NULL) AS min_memory_used,
    if(isfinite(cpu.max_memory_used), cpu.max_memory_used, NULL) AS max_memory_used,
    if(isfinite(cpu.avg_memory_used), cpu.avg_memory_used, NULL) AS avg_memory_used,
    if(isfinite(cpu.percent_memory_used), cpu.percent_memory_used, NULL) AS porcent_memory_used,
    if(isfinite(weight), weight, NULL) AS weight,
    run AS fecha_creacion
FROM pairs
UNION ALL
SELECT node_id, run, run, 0, 0, 0, 100, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, run
FROM node_catalog c, runs
WHERE NOT EXISTS (SELECT 1 FROM pairs n WHERE n.node_id = c.node_id AND n.run = runs.run)
