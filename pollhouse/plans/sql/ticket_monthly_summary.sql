WITH incidents AS (
    SELECT DISTINCT ON (incident_number) *
    FROM help_desk
    ORDER BY incident_number, last_modified_date DESC
)
SELECT
    organization,
    date_trunc('month', make_timestamp(submit_date * 1000000))::DATE AS month_start,
    coalesce(
        list_position(['Servicios', 'Física', 'Lógica', 'Revision'], resolution_category_tier_2), 5
    ) AS tipofalla_id,
    CASE impact WHEN 3000 THEN 3 WHEN 2000 THEN 2 ELSE 1 END AS criticidadticket_id,
    count(*) AS incidents,
    count(duration) AS closed,
    avg(duration) AS mean_hours,
    median(duration) AS median_hours,
    count(*) FILTER (has_impact) AS affected,
    sum(if(has_impact, tiempo_afectacion_minutos, 0)) AS affected_minutes
FROM (
    SELECT
        *,
        if(closed_date > submit_date, (closed_date - submit_date) / 3600, NULL) AS duration,
        isfinite(tiempo_afectacion_minutos) AND tiempo_afectacion_minutos > 0 AS has_impact
    FROM incidents
)
WHERE submit_date >= 0 AND submit_date < epoch(TIMESTAMP '2100-01-01')
GROUP BY ALL
