-- The number of each span within its trace.
SELECT event_id, trace_id,
    row_number() OVER (PARTITION BY trace_id ORDER BY ingested_ts NULLS LAST, event_id) AS trace_seq
FROM spans
