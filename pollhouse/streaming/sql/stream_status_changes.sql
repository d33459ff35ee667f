WITH RECURSIVE statuses AS MATERIALIZED (
    SELECT
        node_id,
        sample_ts,
        min(coalesce(TRY_CAST(trunc(availability) AS BIGINT), 0)) AS status,
        row_number() OVER (PARTITION BY node_id ORDER BY sample_ts) AS step
    FROM response_samples
    WHERE node_id IS NOT NULL AND sample_ts IS NOT NULL
    GROUP BY node_id, sample_ts
),
walk AS (
    SELECT node_id, step, status, 'new' AS reason, sample_ts AS logged FROM statuses WHERE step = 1
    UNION ALL
    SELECT
        s.node_id,
        s.step,
        s.status,
        CASE
            WHEN sample_ts > w.logged + INTERVAL 24 HOUR THEN 'new'
            WHEN s.status <> w.status THEN 'changed'
        END AS why,
        if(why IS NULL, w.logged, sample_ts)
    FROM walk w JOIN statuses s ON s.node_id = w.node_id AND s.step = w.step + 1
)
SELECT node_id AS nodo_id, status AS estatus, logged AS fecha_movimiento, reason
FROM walk
WHERE reason IS NOT NULL
