WITH raw AS (
    SELECT 'max_load' AS mistake, node_id, trunc(max_load) AS a, trunc(min_load) AS b
    FROM cpu_samples
    UNION ALL
    SELECT 'out_unicast', node_id, out_max_unicast_pkts, out_min_unicast_pkts FROM traffic_samples
),
compared AS (
    SELECT mistake, node_id, if(isfinite(a), a, NULL) AS correct, if(isfinite(b), b, NULL) AS legacy
    FROM raw JOIN node_properties USING (node_id)
    WHERE customer_name = 'AZUL'
)
SELECT
    mistake,
    node_id,
    count(*) AS samples,
    count(*) FILTER (correct IS DISTINCT FROM legacy) AS differing,
    max(abs(correct - legacy)) AS largest_difference
FROM compared
GROUP BY ALL
