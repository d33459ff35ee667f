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
)
SELECT
    submitter AS usuarioreporta,
    incident_number AS numreportesoc,
    incident_number AS numreporteproveedor,
    responsibility AS responsable,
    assignee AS ingasignado,
    regexp_replace(detailed_description, '[^a-zA-Z0-9: ]', '', 'g') AS detalle,
    translate(resolution, '''"', '') AS actividad,
    TIMESTAMP '2024-03-12 01:00:00' AS fc_fechacreacion,
    status,
    priority AS prioridad,
    impact AS severidad,
    resolution_category_tier_2 AS descripcion,
    if(isfinite(tiempo_afectacion_minutos) AND tiempo_afectacion_minutos > 0, 1, 0) AS boafectacion,
    if(isfinite(tiempo_afectacion_concil) AND tiempo_afectacion_concil > 0, 1, 0) AS boatribuible,
    status AS ticketstatus_id,
    coalesce(
        list_position(['Servicios', 'Física', 'Lógica', 'Revision'], resolution_category_tier_2), 5
    ) AS tipofalla_id,
    1 AS tiporequerimiento_id,
    if(resolution_category = 'Causa de falla', 1, 2) AS tickettipo_id,
    CASE impact WHEN 3000 THEN 3 WHEN 2000 THEN 2 ELSE 1 END AS criticidadticket_id,
    sitio_id,
    strftime(make_timestamp(submit_date * 1000000), '%Y-%m-%d %H:%M:%S') AS fc_inicioticket,
    strftime(make_timestamp(closed_date * 1000000), '%Y-%m-%d %H:%M:%S') AS fc_finticket,
    greatest(closed_date - submit_date, 0) / 3600 AS duracion,
    TRY_CAST(trunc(tiempo_afectacion_minutos) AS BIGINT) AS tiempo_afectacion_minutos,
    TRY_CAST(trunc(tiempo_afectacion_atribuible) AS BIGINT) AS tiempo_afectacion_atribuible,
    TRY_CAST(trunc(tiempo_afectacion_concil) AS BIGINT) AS tiempo_afectacion_concil
FROM sited
WHERE organization IN ('AZUL', 'AZUL-NORTE', 'AZUL-FONDO')
