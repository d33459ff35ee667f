SELECT
    incident_number,
    last_modified_date,
    if(h.submitter IN ('nan', '<NA>', 'None'), NULL, h.submitter) AS submitter,
    if(h.assignee IN ('nan', '<NA>', 'None'), NULL, h.assignee) AS assignee,
    if(h.resolution IN ('nan', '<NA>', 'None'), NULL, h.resolution) AS resolution,
    if(isnan(h.tiempo_afectacion_minutos), NULL, h.tiempo_afectacion_minutos)
        AS tiempo_afectacion_minutos,
    if(h.submitter IN ('nan', '<NA>', 'None'), 1, 0)
        + if(h.assignee IN ('nan', '<NA>', 'None'), 1, 0)
        + if(h.resolution IN ('nan', '<NA>', 'None'), 1, 0)
        + if(isnan(h.tiempo_afectacion_minutos), 1, 0) AS values_nulled,
    if(h.assignee NOT IN ('nan', '<NA>', 'None'), h.assignee, 'SIN INFORMACION') AS assignee_label
FROM help_desk h
