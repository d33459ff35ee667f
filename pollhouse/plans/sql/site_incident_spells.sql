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
ordered AS (
    SELECT
        sitio_id, submit_date, closed_date,
        max(closed_date) OVER (
            PARTITION BY sitio_id ORDER BY submit_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reach
    FROM sited
    WHERE sitio_id <> 0 AND closed_date > submit_date
),
numbered AS (
    SELECT
        *,
        sum(if(submit_date <= reach, 0, 1)) OVER (PARTITION BY sitio_id ORDER BY submit_date)
            AS spell
    FROM ordered
)
SELECT
    sitio_id,
    min(submit_date) AS spell_start,
    max(closed_date) AS spell_end,
    count(*) AS incidents,
    (spell_end - spell_start) / 3600 AS spell_hours
FROM numbered
GROUP BY sitio_id, spell
