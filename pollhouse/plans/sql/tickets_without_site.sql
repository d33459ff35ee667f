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
    organization,
    submitter,
    if(len(digits) > 0, 'only_zeros', 'no_digits') AS reason,
    if(len(numbers) = 0, '', array_to_string(list_sort(list_distinct(numbers)), ' ')) AS candidates
FROM (
    SELECT *, [n FOR n IN regexp_extract_all(body, '[0-9]+') IF len(n) IN (3, 6)] AS numbers
    FROM sited
)
WHERE organization IN ('AZUL', 'AZUL-NORTE', 'AZUL-FONDO') AND sitio_id = 0
