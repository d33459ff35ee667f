WITH incidents AS (
    SELECT DISTINCT ON (incident_number) *
    FROM help_desk
    ORDER BY incident_number, last_modified_date DESC
),
lives AS (
    SELECT
        organization,
        floor(submit_date / 86400) AS opens,
        if(closed_date IS NULL, NULL, floor(greatest(submit_date, closed_date) / 86400)) AS closes
    FROM incidents
    WHERE organization IS NOT NULL AND submit_date IS NOT NULL
),
calendar AS (
    SELECT t::DATE AS report_date, epoch(t) / 86400 AS today
    FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-03-12', INTERVAL 1 DAY) d(t)
)
SELECT
    organization,
    report_date,
    count(*) FILTER (opens = today) AS opened,
    count(*) FILTER (closes = today) AS closed,
    count(*) FILTER (opens <= today AND (closes IS NULL OR closes > today)) AS backlog
FROM lives, calendar
GROUP BY ALL
