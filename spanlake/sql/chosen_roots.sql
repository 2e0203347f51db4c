-- The root that stands for each trace.
SELECT * FROM spans
WHERE span_kind = 'conversation'
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY ingested_ts DESC NULLS LAST, event_id DESC) = 1
