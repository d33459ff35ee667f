WITH incidents AS (
    SELECT DISTINCT ON (incident_number) *
    FROM help_desk
    ORDER BY incident_number, last_modified_date DESC
)
SELECT
    organization,
    row_number() OVER (
        PARTITION BY organization ORDER BY submit_date DESC, incident_number DESC
    )::INTEGER AS position,
    incident_number,
    submit_date,
    status,
    priority
FROM incidents
WHERE submit_date IS NOT NULL
QUALIFY position <= 5
