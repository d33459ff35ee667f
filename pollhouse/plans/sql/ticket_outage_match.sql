WITH incidents AS (
    SELECT DISTINCT ON (incident_number) *
    FROM help_desk
    ORDER BY incident_number, last_modified_date DESC
),
sited AS (
    SELECT
        *,
        detailed_description AS body,
        CASE
            WHEN contains(body, 'CID: ID')
                THEN regexp_extract_all(substr(body, instr(body, 'CID: ID') + 7, 12), '[0-9]')[:6]
            WHEN contains(body, 'ID')
                THEN regexp_extract_all(substr(body, instr(body, 'ID') + 2, 12), '[0-9]')[:3]
            ELSE regexp_extract_all(body, '[0-9]')[:3]
        END AS digits,
        coalesce(TRY_CAST(array_to_string(digits, '') AS BIGINT), 0) AS sitio_id
    FROM incidents
),
samples AS (
    SELECT node_id, sample_ts, isfinite(availability) AND availability < 1 AS down
    FROM response_samples
)
SELECT
    incident_number,
    sitio_id,
    count(DISTINCT c.node_id) AS site_nodes,
    count(DISTINCT s.node_id) AS sampled_nodes,
    count(DISTINCT s.node_id) FILTER (down) AS down_nodes,
    min(sample_ts) FILTER (down) AS first_down
FROM sited
LEFT JOIN node_catalog c ON site_code = nullif(sitio_id, 0)
LEFT JOIN samples s
    ON s.node_id = c.node_id
    AND epoch_us(sample_ts) BETWEEN (submit_date - 3600) * 1000000 AND submit_date * 1000000
WHERE organization IN ('AZUL', 'AZUL-NORTE', 'AZUL-FONDO')
GROUP BY incident_number, sitio_id
