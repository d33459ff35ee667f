SELECT DISTINCT ON (incident_number)
    incident_number AS numreportesoc,
    status,
    regexp_replace(detailed_description, '[^a-zA-Z0-9: ]', '', 'g') AS detalle,
    translate(resolution, '''"', '') AS actividad,
    coalesce(
        list_position(['Servicios', 'Física', 'Lógica', 'Revision'], resolution_category_tier_2), 5
    ) AS tipofalla_id,
    CASE impact WHEN 3000 THEN 3 WHEN 2000 THEN 2 ELSE 1 END AS criticidadticket_id,
    strftime(make_timestamp(submit_date * 1000000), '%Y-%m-%d %H:%M:%S') AS fc_inicioticket,
    greatest(closed_date - submit_date, 0) / 3600 AS duracion
FROM help_desk
WHERE organization IN ('AZUL', 'AZUL-NORTE', 'AZUL-FONDO') AND submit_date IS NOT NULL
ORDER BY incident_number, last_modified_date
