WITH spans AS (
    SELECT DISTINCT
        *,
        epoch_us(sample_ts) AS finish,
        finish - TRY_CAST(floor(weight) AS INTEGER)::BIGINT * 1000000 AS start
    FROM traffic_samples
    WHERE node_id IS NOT NULL AND interface_id IS NOT NULL AND sample_ts IS NOT NULL
        AND weight BETWEEN 1 AND 86400
),
slotted AS (
    SELECT *, unnest(range(start // 300000000 - 1, finish // 300000000 + 1)) * 300000000 AS slot
    FROM spans
),
overlapping AS (
    SELECT
        *,
        least(finish, slot + 300000000) - greatest(start, slot) AS overlap,
        if(isfinite(in_avg_bps) AND in_avg_bps >= 0, overlap, NULL) AS in_overlap,
        if(isfinite(out_avg_bps) AND out_avg_bps >= 0, overlap, NULL) AS out_overlap
    FROM slotted
    WHERE overlap > 0
),
rates AS (
    SELECT
        node_id,
        interface_id,
        slot,
        sum(in_avg_bps * in_overlap) / sum(in_overlap) AS in_bps,
        sum(out_avg_bps * out_overlap) / sum(out_overlap) AS out_bps
    FROM overlapping
    GROUP BY ALL
)
SELECT
    node_id,
    make_timestamp(slot) AS slot_start,
    count(*) AS interfaces,
    sum(in_bps) AS in_bps,
    sum(out_bps) AS out_bps
FROM rates
GROUP BY ALL
