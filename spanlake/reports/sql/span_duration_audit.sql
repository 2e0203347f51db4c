SELECT event_id, duration_ms AS reported_ms, (epoch_us(end_ts) - epoch_us(start_ts)) // 1000 AS computed_ms,
    CASE WHEN computed_ms IS NULL THEN 'no_times' WHEN end_ts < start_ts THEN 'backwards'
        WHEN duration_ms IS NULL THEN 'unreported' WHEN duration_ms = computed_ms THEN 'match'
        ELSE 'mismatch' END AS verdict
FROM spans
