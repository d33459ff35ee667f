WITH states AS (
    SELECT nodo_id, fecha_movimiento AS since, max(coalesce(estatus, 0)) > 0 AS up
    FROM status_log
    WHERE fecha_movimiento <= TIMESTAMP '2024-03-12 01:00:00'
    GROUP BY ALL
),
spans AS (
    SELECT
        *,
        lag(up) OVER in_time AS was_up,
        epoch_us(lead(since, 1, TIMESTAMP '2024-03-12 01:00:00') OVER in_time) - epoch_us(since)
            AS micros
    FROM states
    WINDOW in_time AS (PARTITION BY nodo_id ORDER BY since)
)
SELECT
    nodo_id,
    sum(if(up, micros, 0)) / 1e6 AS up_seconds,
    sum(if(up, 0, micros)) / 1e6 AS down_seconds,
    count(*) FILTER (was_up AND NOT up) AS failures,
    count(*) FILTER (up AND NOT was_up) AS repairs,
    up_seconds / nullif(failures, 0) AS seconds_per_failure,
    down_seconds / nullif(repairs, 0) AS seconds_per_repair
FROM spans
GROUP BY nodo_id
