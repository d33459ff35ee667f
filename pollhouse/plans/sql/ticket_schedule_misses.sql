WITH incidents AS (
    SELECT DISTINCT ON (incident_number) *
    FROM help_desk
    ORDER BY incident_number, last_modified_date DESC
)
SELECT
    organization,
    date_trunc('month', make_timestamp(submit_date * 1000000))::DATE AS month_start,
    count(*) AS incidents,
    count(*) FILTER (NOT is_missed) AS loaded,
    count(*) FILTER (is_missed) AS missed,
    count(*) FILTER (is_missed AND has_impact) AS missed_with_impact
FROM (
    SELECT
        *,
        submit_date % 3600 BETWEEN 1 AND 3299 AS is_missed,
        isfinite(tiempo_afectacion_minutos) AND tiempo_afectacion_minutos > 0 AS has_impact
    FROM incidents
)
WHERE organization IN ('AZUL', 'AZUL-NORTE', 'AZUL-FONDO')
    AND submit_date >= 0 AND submit_date < epoch(TIMESTAMP '2100-01-01')
GROUP BY ALL
