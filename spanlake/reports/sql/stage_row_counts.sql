WITH arrived AS (
    SELECT year, month, day, hour, count(*) AS loaded, count(*) FILTER (NOT well_formed) AS malformed
    FROM deliveries GROUP BY ALL
), kept AS (
    SELECT *, bool_or(span_kind = 'conversation') OVER (PARTITION BY arrival, trace_id) AS rooted
    FROM spans_per_partition
)
SELECT year, month, day, hour, loaded, malformed, loaded - malformed - count(event_id) AS duplicates,
    count(event_id) AS unique_events, count(DISTINCT trace_id) FILTER (rooted) AS conversations,
    count(*) FILTER (span_kind = 'llm_call') AS llm_calls,
    count(*) FILTER (span_kind = 'llm_call' AND NOT rooted) AS unjoined_llm_calls
FROM arrived LEFT JOIN kept USING (year, month, day, hour)
GROUP BY year, month, day, hour, loaded, malformed
