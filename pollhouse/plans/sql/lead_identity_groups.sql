WITH RECURSIVE phones AS MATERIALIZED (
    SELECT lead_id, ltrim(regexp_extract(raw, '^ *\+?([0-9]+) *$', 1), '0') AS phone
    FROM (SELECT lead_id, unnest([celular_contacto, num_alt_contacto]) AS raw FROM leads)
    WHERE trim(phone, '9') <> ''
),
reachable AS (
    SELECT lead_id, lead_id AS origin FROM leads
    UNION
    SELECT b.lead_id, r.origin
    FROM reachable r
    JOIN phones a ON a.lead_id = r.lead_id
    JOIN phones b ON b.phone = a.phone
    WHERE r.origin < b.lead_id
)
SELECT lead_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY lead_id
