WITH faulty AS (
    SELECT
        interface_id,
        sample_ts,
        max(if(isfinite(in_errors), in_errors, 0) + if(isfinite(out_errors), out_errors, 0))
            AS errors
    FROM error_samples
    WHERE interface_id IS NOT NULL AND sample_ts IS NOT NULL
    GROUP BY ALL
    HAVING errors > 0
),
linked AS (
    SELECT
        *,
        lag(sample_ts) OVER (PARTITION BY interface_id ORDER BY sample_ts)
            >= sample_ts - INTERVAL 360 SECOND AS continues
    FROM faulty
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY interface_id ORDER BY sample_ts) AS burst
    FROM linked
)
SELECT
    interface_id,
    min(sample_ts) AS burst_start,
    max(sample_ts) AS burst_end,
    count(*) AS faulty_samples,
    sum(errors) AS total_errors,
    max(errors) AS peak_errors
FROM numbered
GROUP BY interface_id, burst
