WITH RECURSIVE run_times AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2024-03-10 22:00:00', TIMESTAMP '2024-03-11 22:00:00', INTERVAL 1 HOUR
    )) AS run
    UNION
    SELECT unnest(generate_series(
        TIMESTAMP '2024-03-11 22:00:00', TIMESTAMP '2024-03-12 01:00:00', INTERVAL 240 SECOND
    ))
),
runs AS (
    SELECT run, row_number() OVER (ORDER BY run) AS step FROM run_times
),
newest AS (
    SELECT run, s.*
    FROM response_samples s
    JOIN node_properties USING (node_id)
    JOIN runs ON sample_ts > run - INTERVAL 360 SECOND AND sample_ts <= run
    WHERE customer_name = 'AZUL'
    QUALIFY rank() OVER (PARTITION BY run, s.node_id ORDER BY sample_ts DESC) = 1
),
reported AS (
    SELECT run, node_id, min(coalesce(TRY_CAST(trunc(availability) AS BIGINT), 0)) AS status
    FROM newest r
    WHERE EXISTS (
        SELECT 1 FROM cpu_samples c
        WHERE c.node_id = r.node_id
            AND abs(epoch_us(c.sample_ts) - epoch_us(r.sample_ts)) <= 149000000
    )
    GROUP BY ALL
),
nodes AS (SELECT node_id FROM node_catalog UNION SELECT node_id FROM reported),
grid AS MATERIALIZED (
    SELECT
        step, runs.run, nodes.node_id,
        coalesce(status, if(nodes.node_id IN (SELECT node_id FROM node_catalog), 0, NULL)) AS status
    FROM runs JOIN nodes ON true
    LEFT JOIN reported r ON r.run = runs.run AND r.node_id = nodes.node_id
),
walk(step, node_id, status, logged, held, reason) AS (
    SELECT 0::BIGINT, node_id, NULL::BIGINT, NULL::TIMESTAMP, false, NULL::VARCHAR FROM nodes
    UNION ALL
    SELECT
        step, node_id, status, logged_now,
        coalesce(logged_now >= run - INTERVAL 24 HOUR, false), why
    FROM (
        SELECT
            g.step, g.run, g.node_id, coalesce(g.status, w.status) AS status,
            CASE
                WHEN g.status IS NULL THEN NULL
                WHEN NOT w.held THEN 'new'
                WHEN g.status <> w.status THEN 'changed'
            END AS why,
            if(why IS NULL, w.logged, g.run) AS logged_now
        FROM walk w JOIN grid g ON g.step = w.step + 1 AND g.node_id = w.node_id
    )
)
SELECT
    node_id AS nodo_id,
    status AS estatus,
    logged AS fecha_movimiento,
    reason,
    logged < TIMESTAMP '2024-03-11 01:00:00' AS purged
FROM walk
WHERE reason IS NOT NULL
