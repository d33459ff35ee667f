WITH incidents AS (
    SELECT DISTINCT ON (incident_number) *
    FROM help_desk
    ORDER BY incident_number, last_modified_date DESC
),
times AS (
    SELECT
        incident_number,
        CASE
            WHEN submit_date >= 0 AND submit_date < epoch(TIMESTAMP '2100-01-01')
            THEN make_timestamp(submit_date * 1000000)
        END AS utc
    FROM incidents
)
SELECT
    incident_number,
    strftime(utc, '%Y-%m-%d %H:%M:%S') AS utc_text,
    utc - INTERVAL 6 HOUR AS fixed_time,
    timezone('America/Mexico_City', timezone('UTC', utc)) AS zone_time,
    fixed_time <> zone_time AS clocks_differ,
    strftime(zone_time, '%Y-%m-%d') AS local_date,
    strftime(zone_time - INTERVAL 1 DAY, '%Y-%m-%d') AS previous_date
FROM times
