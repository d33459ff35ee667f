SELECT
    r.node_id,
    r.sample_ts AS response_ts,
    c.sample_ts AS cpu_ts,
    if(isfinite(r.avg_response_time), r.avg_response_time, NULL) AS avg_response_time,
    if(isfinite(r.availability), r.availability, NULL) AS availability,
    if(isfinite(c.avg_load), c.avg_load, NULL) AS avg_load,
    if(isfinite(c.percent_memory_used), c.percent_memory_used, NULL) AS percent_memory_used
FROM response_samples r
LEFT JOIN cpu_samples c
    ON c.node_id = r.node_id AND abs(epoch_us(c.sample_ts) - epoch_us(r.sample_ts)) <= 149000000
