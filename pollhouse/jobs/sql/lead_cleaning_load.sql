WITH unblanked AS (
    SELECT
        lead_id,
        CASE
            WHEN NOT regexp_full_match(COLUMNS(* EXCLUDE (lead_id)), '[\t-\r\x{85}\pZ]*')
            THEN COLUMNS(* EXCLUDE (lead_id))
        END
    FROM leads
),
typed AS (
    SELECT
        lead_id, nombre, correo, canal, comentario,
        TRY_CAST(regexp_extract(
            coalesce(COLUMNS(* EXCLUDE (lead_id, nombre, correo, canal, comentario)), '0'),
            '^ *([+-]?[0-9]+) *$',
            1
        ) AS BIGINT)
    FROM unblanked
)
SELECT * FROM typed
WHERE COLUMNS(* EXCLUDE (lead_id, nombre, correo, canal, comentario)) IS NOT NULL
