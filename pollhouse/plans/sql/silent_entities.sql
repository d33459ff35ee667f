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
    SELECT unnest(['cpu', 'response']) AS feed, node_id AS entity, node_id FROM node_catalog
    UNION ALL BY NAME
    SELECT unnest(['traffic', 'errors']) AS feed, interface_id AS entity, *
    FROM interface_catalog SEMI JOIN node_catalog USING (node_id)
),
sightings AS (
    SELECT
        feed,
        entity,
        count(sample_ts) AS timed,
        max(sample_ts) FILTER (sample_ts <= TIMESTAMP '2024-03-12 01:00:00') AS last_seen
    FROM samples
    GROUP BY ALL
)
SELECT
    feed,
    node_id,
    interface_id,
    CASE
        WHEN customer_name IS DISTINCT FROM 'AZUL' THEN 'other_tenant'
        WHEN coalesce(timed, 0) = 0 THEN 'never_sampled'
        WHEN last_seen IS NULL THEN 'only_later_samples'
        WHEN last_seen <= TIMESTAMP '2024-03-12 00:54:00' THEN 'stale'
        WHEN feed = 'response' THEN 'no_cpu_sample'
        ELSE 'filed_elsewhere'
    END AS reason,
    last_seen
FROM expected
ANTI JOIN extracted USING (feed, entity)
LEFT JOIN node_properties USING (node_id)
LEFT JOIN sightings USING (feed, entity)
