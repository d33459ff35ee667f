WITH names AS (
    SELECT
        unnest([
            'lead_id', 'nombre', 'correo', 'canal', 'comentario', 'status', 'celular_contacto',
            'num_alt_contacto', 'cp', 'telefono_entrega_sim_1', 'telefono_entrega_sim_2',
            'portabilidad_dn_actual', 'portabilidad_dn_temporal', 'portabilidad_nip_portabilidad',
            'num_nomina'
        ]) AS column_name,
        unnest(range(1, 16))::INTEGER AS position
),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM leads) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT
    column_name,
    position,
    if(position = 1, 'bigint', 'string') AS data_type,
    (SELECT count(*) FROM leads) AS row_count,
    count(cell) AS non_null,
    count(*) FILTER (regexp_full_match(cell, '[\t-\r\x{85}\pZ]*')) AS blank,
    count(DISTINCT cell) AS distinct_values
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name, position
