WITH samples AS (
    SELECT 'cpu' AS feed, node_id, node_id AS entity, sample_ts FROM cpu_samples
    UNION ALL SELECT 'response', node_id, node_id, sample_ts FROM response_samples
    UNION ALL SELECT 'traffic', node_id, interface_id, sample_ts FROM traffic_samples
    UNION ALL SELECT 'errors', node_id, interface_id, sample_ts FROM error_samples
),
newest AS (
    SELECT s.*
    FROM samples s JOIN node_properties USING (node_id)
    WHERE customer_name = 'AZUL'
        AND entity IS NOT NULL
        AND sample_ts > TIMESTAMP '2024-03-12 00:54:00'
        AND sample_ts <= TIMESTAMP '2024-03-12 01:00:00'
    QUALIFY rank() OVER (PARTITION BY feed, s.node_id, entity ORDER BY sample_ts DESC) = 1
),
extracted AS (
    SELECT feed, entity FROM newest WHERE feed <> 'response'
    UNION ALL
    SELECT feed, entity
    FROM newest r JOIN cpu_samples c USING (node_id)
    WHERE feed = 'response' AND abs(epoch_us(c.sample_ts) - epoch_us(r.sample_ts)) <= 149000000
),
expected AS (
    SELECT unnest(['cpu', 'response']) AS feed, node_id AS entity FROM node_catalog
    UNION ALL
    SELECT unnest(['traffic', 'errors']), interface_id
    FROM interface_catalog SEMI JOIN node_catalog USING (node_id)
),
loaded_rows AS (
    SELECT feed AS job, false AS placeholder FROM extracted
    UNION ALL
    SELECT feed, true FROM expected ANTI JOIN extracted USING (feed, entity)
    UNION ALL
    SELECT 'tickets', false FROM help_desk
    WHERE organization IN ('AZUL', 'AZUL-NORTE', 'AZUL-FONDO')
        AND epoch(TIMESTAMP '2024-03-12 01:00:00') - submit_date BETWEEN 0 AND 300
)
SELECT
    job,
    count(*) FILTER (NOT placeholder) AS extracted,
    count(*) FILTER (placeholder) AS missing,
    count(placeholder) AS loaded
FROM (VALUES ('cpu'), ('response'), ('traffic'), ('errors'), ('tickets')) jobs(job)
LEFT JOIN loaded_rows USING (job)
GROUP BY job
