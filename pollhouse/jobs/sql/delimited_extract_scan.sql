WITH tokens AS (
    SELECT
        line_id,
        line_text,
        regexp_extract_all('|' || line_text, '\|("(?:[^"]|"")*"|[^"|]*)', 1) AS raw,
        CASE
            WHEN coalesce(line_text, '') IN ('', 'bp|nombre|canal|intentos|fecha_alta|monto')
                THEN 'skipped'
            WHEN len(raw) > 6 OR array_to_string(raw, '|') <> line_text THEN 'rejected'
            WHEN regexp_matches(line_text, '[\r\n]') THEN 'rejected'
            ELSE 'ok'
        END AS outcome
    FROM lead_extract
),
lines AS (
    SELECT
        line_id,
        outcome,
        CASE WHEN outcome = 'ok' THEN [
            nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '') FOR f IN raw
        ] END AS fields
    FROM tokens
),
typed AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(fields[4], '^[0-9]{1,9}$') AS INTEGER) AS intentos,
        TRY_CAST(regexp_extract(fields[5], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS fecha_alta,
        TRY_CAST(
            regexp_extract(fields[6], '^-?[0-9]{1,10}(\.[0-9]{1,2})?$') AS DECIMAL(12, 2)
        ) AS monto
    FROM lines
)
SELECT
    line_id,
    CASE
        WHEN fields[4] IS NOT NULL AND intentos IS NULL THEN 'bad_value'
        WHEN fields[5] IS NOT NULL AND fecha_alta IS NULL THEN 'bad_value'
        WHEN fields[6] IS NOT NULL AND monto IS NULL THEN 'bad_value'
        ELSE outcome
    END AS outcome,
    fields[1] AS bp,
    fields[2] AS nombre,
    fields[3] AS canal,
    intentos,
    fecha_alta,
    monto
FROM typed
