-- One span per trace and span id.
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY event_id DESC) = 1
