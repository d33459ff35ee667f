WITH marks AS (
    SELECT node_id, TIMESTAMP '2024-03-11 22:00:00' AS silent_since FROM node_catalog
    UNION
    SELECT node_id, sample_ts
    FROM response_samples SEMI JOIN node_catalog USING (node_id)
    WHERE sample_ts BETWEEN TIMESTAMP '2024-03-11 22:00:00' AND TIMESTAMP '2024-03-12 01:00:00'
)
SELECT
    node_id,
    silent_since,
    silent_since + INTERVAL 360 SECOND AS alert_time,
    lead(silent_since) OVER (PARTITION BY node_id ORDER BY silent_since) AS resumed
FROM marks
QUALIFY alert_time <= TIMESTAMP '2024-03-12 01:00:00' AND (resumed IS NULL OR resumed > alert_time)
