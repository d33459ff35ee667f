WITH samples AS (
    SELECT 'cpu' AS feed, 300 AS period, node_id, sample_ts FROM cpu_samples
    UNION
    SELECT 'response', 240, node_id, sample_ts FROM response_samples
),
spans AS (
    -- A sample is the one to pick until it is too old or the next one arrives.
    SELECT
        feed,
        node_id,
        ceil(epoch_us(least(
            sample_ts + INTERVAL 360 SECOND,
            lead(sample_ts) OVER (PARTITION BY feed, node_id ORDER BY sample_ts)
        )) / (period * 1e6)) - ceil(epoch_us(sample_ts) / (period * 1e6)) AS picks
    FROM samples JOIN node_properties USING (node_id)
    WHERE customer_name = 'AZUL' AND sample_ts IS NOT NULL
)
SELECT
    feed,
    node_id,
    count(*) AS samples,
    count(*) FILTER (picks = 0) AS never_picked,
    count(*) FILTER (picks = 1) AS picked_once,
    count(*) FILTER (picks = 2) AS picked_twice
FROM spans
GROUP BY ALL
