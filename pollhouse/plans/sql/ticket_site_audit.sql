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
)
SELECT
    incident_number,
    CASE WHEN body LIKE '%CID: ID%' THEN 'cid' WHEN body LIKE '%ID%' THEN 'id' ELSE 'anywhere' END
        AS site_rule,
    if(len(digits) = 0, '', array_to_string(digits, '')) AS site_digits,
    sitio_id,
    CASE
        WHEN coalesce(len(digits), 0) = 0 THEN 'missing'
        WHEN sitio_id IN (SELECT site_code FROM node_catalog) THEN 'known'
        ELSE 'unknown'
    END AS site_state
FROM sited
