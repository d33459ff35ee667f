WITH cells AS (
    SELECT 'customer_name' AS column_name, customer_name AS written, ['AZUL'] AS expected
    FROM node_properties
    UNION ALL
    SELECT 'organization', organization, ['AZUL', 'AZUL-NORTE', 'AZUL-FONDO'] FROM help_desk
    UNION ALL
    SELECT 'resolution_category', resolution_category, ['Causa de falla'] FROM help_desk
    UNION ALL
    SELECT
        'resolution_category_tier_2',
        resolution_category_tier_2,
        ['Servicios', 'Física', 'Lógica', 'Revision']
    FROM help_desk
)
SELECT column_name, written, meant, count(*) AS row_count
FROM (SELECT *, unnest(expected) AS meant FROM cells)
WHERE written <> meant AND lower(strip_accents(trim(written, ' '))) = lower(strip_accents(meant))
GROUP BY ALL
