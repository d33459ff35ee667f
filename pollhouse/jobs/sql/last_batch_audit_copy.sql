WITH runs AS (SELECT TIMESTAMP '2024-03-12 01:00:00' + to_hours(unnest([-1, 0, 1])) AS run)
SELECT
    incident_number AS numreportesoc,
    status,
    translate(resolution, '''"', '') AS actividad,
    run AS fc_fechacreacion
FROM help_desk JOIN runs ON epoch(run) - submit_date BETWEEN 0 AND 300
WHERE organization IN ('AZUL', 'AZUL-NORTE', 'AZUL-FONDO')
QUALIFY run = max(run) OVER ()
