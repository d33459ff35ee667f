WITH runs AS (SELECT TIMESTAMP '2024-03-12 01:00:00' AS run),
newest AS (
    SELECT run, s.*
    FROM response_samples s
    JOIN node_properties USING (node_id)
    JOIN runs ON sample_ts > run - INTERVAL 360 SECOND AND sample_ts <= run
    WHERE customer_name = 'AZUL'
    QUALIFY rank() OVER (PARTITION BY run, s.node_id ORDER BY sample_ts DESC) = 1
),
reported AS (
    SELECT DISTINCT node_id, if(isfinite(availability), availability, NULL) AS availability
    FROM newest r
    WHERE EXISTS (
        SELECT 1 FROM cpu_samples c
        WHERE c.node_id = r.node_id
            AND abs(epoch_us(c.sample_ts) - epoch_us(r.sample_ts)) <= 149000000
    )
),
statuses AS (
    SELECT node_id, coalesce(TRY_CAST(trunc(availability) AS BIGINT), 0) AS status FROM reported
    UNION ALL
    SELECT node_id, 0 FROM node_catalog ANTI JOIN reported USING (node_id)
),
previous AS (
    SELECT DISTINCT ON (nodo_id) nodo_id, coalesce(estatus, 0) AS status
    FROM status_log
    ORDER BY nodo_id, fecha_movimiento DESC NULLS FIRST, status DESC
)
SELECT * FROM status_log
WHERE fecha_movimiento IS NULL OR fecha_movimiento >= TIMESTAMP '2024-03-11 01:00:00'
UNION ALL
SELECT node_id, s.status, TIMESTAMP '2024-03-12 01:00:00'
FROM statuses s LEFT JOIN previous p ON p.nodo_id = s.node_id
WHERE s.status IS DISTINCT FROM p.status
