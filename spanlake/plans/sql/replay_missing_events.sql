SELECT event_id, request_id, trace_id, agent_name, span_kind, ingested_at, year, month, day, hour
FROM landed_requests ANTI JOIN bronze_events USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY instant(ingested_at) DESC NULLS LAST, received, request_id) = 1
