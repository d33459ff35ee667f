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
columns AS (
    SELECT
        unnest(['bp', 'nombre', 'canal', 'intentos', 'fecha_alta', 'monto']) AS column_name,
        unnest([1, 2, 3, 4, 5, 6]) AS position
),
evidence AS (
    SELECT
        column_name,
        position,
        count(cell) AS filled,
        count(*) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]{1,18} *')) AS whole_numbers,
        count(*) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]{1,18}\.[0-9]+ *')) AS fractions
    FROM (SELECT c.*, fields[position] AS cell FROM columns c LEFT JOIN lines ON true)
    GROUP BY ALL
)
SELECT
    column_name,
    position,
    CASE
        WHEN filled > 0 AND whole_numbers = filled THEN 'bigint'
        WHEN filled > 0 AND whole_numbers + fractions = filled THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    filled,
    whole_numbers,
    fractions
FROM evidence
