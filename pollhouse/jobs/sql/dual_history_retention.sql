WITH runs AS (
    SELECT TIMESTAMP '2024-03-12 01:00:00' - to_hours(unnest([27, 25, 24, 1, 0])) AS run
),
newest AS (
    SELECT run, s.*
    FROM error_samples s
    JOIN node_properties USING (node_id)
    JOIN runs ON sample_ts > run - INTERVAL 360 SECOND AND sample_ts <= run
    WHERE customer_name = 'AZUL' AND interface_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY run, s.node_id, interface_id ORDER BY sample_ts DESC) = 1
),
batches AS (
    SELECT run, interface_id FROM newest
    UNION ALL
    SELECT run, interface_id
    FROM interface_catalog c, runs
    WHERE node_id IN (SELECT node_id FROM node_catalog)
        AND NOT EXISTS (
            SELECT 1 FROM newest n WHERE n.interface_id = c.interface_id AND n.run = runs.run
        )
),
counts AS (
    SELECT
        run AS fecha_creacion,
        count(*) AS row_count,
        count(DISTINCT interface_id) AS interface_count
    FROM batches
    GROUP BY run
)
SELECT 'long' AS history, * FROM counts
UNION ALL
SELECT 'short', * FROM counts WHERE fecha_creacion >= TIMESTAMP '2024-03-11 01:00:00'
