SELECT
    nullif(incident_number, '') AS incident_number,
    last_modified_date,
    submit_date,
    nullif(organization, '') AS organization,
    nullif(submitter, '') AS submitter,
    nullif(detailed_description, '') AS detailed_description,
    nullif(resolution, '') AS resolution,
    status,
    if(isfinite(tiempo_afectacion_minutos), tiempo_afectacion_minutos, NULL)
        AS tiempo_afectacion_minutos
FROM help_desk
