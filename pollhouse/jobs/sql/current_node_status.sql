SELECT DISTINCT ON (nodo_id)
    nodo_id,
    coalesce(estatus, 0) AS estatus,
    fecha_movimiento,
    count(*) OVER (PARTITION BY nodo_id) AS log_rows,
    floor(
        (epoch_us(TIMESTAMP '2024-03-12 01:00:00') - epoch_us(fecha_movimiento)) / 1e6
    )::BIGINT AS age_seconds
FROM status_log
ORDER BY nodo_id, fecha_movimiento DESC NULLS FIRST, 2 DESC
