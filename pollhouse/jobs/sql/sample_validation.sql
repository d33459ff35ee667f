WITH samples AS (
    SELECT 'cpu' AS feed, * FROM cpu_samples
    UNION ALL BY NAME SELECT 'response' AS feed, * FROM response_samples
    UNION ALL BY NAME SELECT 'traffic' AS feed, * FROM traffic_samples
    UNION ALL BY NAME SELECT 'errors' AS feed, * FROM error_samples
),
listed AS (
    SELECT
        *,
        list_value(*COLUMNS(* EXCLUDE (feed, node_id, interface_id, sample_ts))) AS measures
    FROM samples
)
SELECT
    feed,
    CASE
        WHEN node_id IS NULL THEN 'no_key'
        WHEN interface_id IS NULL AND feed IN ('traffic', 'errors') THEN 'no_key'
        WHEN sample_ts IS NULL THEN 'no_time'
        WHEN list_bool_or([NOT isfinite(m) FOR m IN measures]) THEN 'not_finite'
        WHEN list_bool_or([m < 0 FOR m IN measures]) THEN 'negative'
        WHEN greatest(
            min_load, max_load, avg_load, percent_memory_used, percent_loss, availability
        ) > 100 THEN 'over_100'
        WHEN min_load > max_load
            OR min_memory_used > max_memory_used
            OR min_response_time > max_response_time
            OR in_min_bps > in_max_bps
            OR in_min_unicast_pkts > in_max_unicast_pkts
            OR in_min_multicast_pkts > in_max_multicast_pkts
            OR out_min_bps > out_max_bps
            OR out_min_unicast_pkts > out_max_unicast_pkts
            OR out_min_multicast_pkts > out_max_multicast_pkts
            THEN 'min_above_max'
        ELSE 'ok'
    END AS verdict,
    count(*) AS row_count,
    count(DISTINCT node_id) AS node_count
FROM listed
GROUP BY ALL
