WITH runs AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2024-03-11 22:00:00', TIMESTAMP '2024-03-12 01:00:00', INTERVAL 300 SECOND
    )) AS run
),
newest AS (
    SELECT run, s.*
    FROM error_samples s
    JOIN node_properties USING (node_id)
    JOIN runs ON sample_ts > run - INTERVAL 360 SECOND AND sample_ts <= run
    WHERE customer_name = 'AZUL' AND interface_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY run, s.node_id, interface_id ORDER BY sample_ts DESC) = 1
)
SELECT
    node_id AS nodo_id,
    sample_ts AS fecha_origen,
    interface_id,
    if(isfinite(in_discards), in_discards, NULL) AS in_discards,
    if(isfinite(in_errors), in_errors, NULL) AS in_errors,
    if(isfinite(out_discards), out_discards, NULL) AS out_discards,
    if(isfinite(out_errors), out_errors, NULL) AS out_errors,
    if(isfinite(late_collisions), late_collisions, NULL) AS late_collisions,
    if(isfinite(crc_align_errors), crc_align_errors, NULL) AS crca_lign_errors,
    if(isfinite(weight), weight, NULL) AS weight,
    run AS fecha_creacion
FROM newest
UNION ALL
SELECT node_id, run, interface_id, 0, 0, 0, 0, 0, 0, 0, run
FROM interface_catalog c, runs
WHERE node_id IN (SELECT node_id FROM node_catalog)
    AND NOT EXISTS (
        SELECT 1 FROM newest n WHERE n.interface_id = c.interface_id AND n.run = runs.run
    )
