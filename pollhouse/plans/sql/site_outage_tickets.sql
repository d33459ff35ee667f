WITH states AS (
    SELECT node_id, sample_ts, min(availability) < 1 AS down
    FROM response_samples
    WHERE node_id IS NOT NULL AND sample_ts IS NOT NULL AND isfinite(availability)
    GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        sum(if(down, 0, 1)) OVER in_time AS ups_so_far,
        lead(sample_ts) OVER in_time AS next_time
    FROM states
    WINDOW in_time AS (PARTITION BY node_id ORDER BY sample_ts)
),
outages AS (
    SELECT
        site_code::BIGINT AS sitio_id,
        min(sample_ts) AS started,
        max(coalesce(next_time, sample_ts)) AS ended
    FROM numbered JOIN node_catalog USING (node_id)
    WHERE down AND site_code <> 0
    GROUP BY site_code, node_id, ups_so_far
),
openings AS (
    SELECT DISTINCT sitio_id, started FROM outages o
    WHERE NOT EXISTS (
        SELECT 1 FROM outages e
        WHERE e.sitio_id = o.sitio_id AND e.started < o.started AND e.ended >= o.started
    )
),
stretches AS (
    SELECT s.sitio_id, s.started, max(ended) AS ended, count(*) AS node_outages
    FROM outages o ASOF JOIN openings s ON o.sitio_id = s.sitio_id AND o.started >= s.started
    GROUP BY ALL
),
incidents AS (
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
)
SELECT DISTINCT ON (s.sitio_id, started)
    s.*,
    incident_number AS first_ticket,
    (submit_date * 1000000 - epoch_us(started)) / 1e6 AS seconds_to_ticket
FROM stretches s
LEFT JOIN sited t
    ON t.sitio_id = s.sitio_id
    AND organization IN ('AZUL', 'AZUL-NORTE', 'AZUL-FONDO')
    AND submit_date * 1000000 - epoch_us(started) BETWEEN 0 AND 3600000000
ORDER BY submit_date, incident_number
