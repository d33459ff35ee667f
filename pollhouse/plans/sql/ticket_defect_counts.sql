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
    WHERE organization IN ('AZUL', 'AZUL-NORTE', 'AZUL-FONDO')
),
defects AS (
    SELECT
        sitio_id = 0 AS site,
        (resolution_category_tier_2 IN ('Servicios', 'Física', 'Lógica', 'Revision')) IS NOT TRUE
            AS fault,
        resolution_category IS DISTINCT FROM 'Causa de falla' AS kind,
        (impact IN (2000, 3000)) IS NOT TRUE AS criticality,
        (closed_date > submit_date) IS NOT TRUE AS duration
    FROM sited
)
SELECT
    count(*) AS incidents,
    count(*) FILTER (site OR fault OR kind OR criticality OR duration) AS with_defect,
    count(*) FILTER (site) AS without_site,
    count(*) FILTER (fault) AS catch_all_fault_type,
    count(*) FILTER (kind) AS catch_all_ticket_type,
    count(*) FILTER (criticality) AS catch_all_criticality,
    count(*) FILTER (duration) AS without_duration
FROM defects
