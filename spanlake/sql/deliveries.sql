-- Every Bronze row with its times parsed.
SELECT *,
    instant(start_time) AS start_ts,
    instant(end_time) AS end_ts,
    instant(ingested_at) AS ingested_ts,
    [year, month, day, hour] AS arrival,
    CASE WHEN hour BETWEEN 0 AND 23 AND year BETWEEN 1 AND 9999
        THEN try_cast(printf('%04d-%02d-%02d %02d:00:00', year, month, day, hour) AS TIMESTAMP)
    END AS arrival_hour,
    (event_id || trace_id || span_id || agent_name || span_kind || start_time) IS NOT NULL AS well_formed,
    coalesce(status IN ('error', 'timeout'), false) AS failed,
    CASE WHEN regexp_full_match(user_id_hashed, '[0-9a-f]{16}') THEN user_id_hashed
        ELSE sha256(user_id_hashed)[:16] END AS masked_user
FROM bronze_events
