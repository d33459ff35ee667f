WITH runs AS (SELECT TIMESTAMP '2024-03-12 01:00:00' AS run),
newest AS (
    SELECT run, s.*
    FROM traffic_samples s
    JOIN node_properties USING (node_id)
    JOIN runs ON sample_ts > run - INTERVAL 360 SECOND AND sample_ts <= run
    WHERE customer_name = 'AZUL' AND interface_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY run, s.node_id, interface_id ORDER BY sample_ts DESC) = 1
),
loaded AS (
    SELECT
        interface_id,
        sample_ts - INTERVAL 6 HOUR AS fecha_origen,
        node_id AS nodo_id,
        CASE WHEN isfinite(COLUMNS('^in_|^out_|^weight')) THEN COLUMNS('^in_|^out_|^weight') END,
        run AS fecha_creacion
    FROM newest
    UNION ALL
    SELECT
        interface_id, run - INTERVAL 6 HOUR, node_id,
        0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, run
    FROM interface_catalog c, runs
    WHERE node_id IN (SELECT node_id FROM node_catalog)
        AND NOT EXISTS (
            SELECT 1 FROM newest n WHERE n.interface_id = c.interface_id AND n.run = runs.run
        )
)
SELECT * REPLACE (
    out_max_unicast_pkts AS out_min_unicast_pkts, out_min_unicast_pkts AS out_max_unicast_pkts
)
FROM loaded
