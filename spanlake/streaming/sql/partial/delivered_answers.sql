-- Every distinct answer of every event. The human verdict is given only for traces that no model learns from.
SELECT event_id, any_value(CASE WHEN sha256(trace_id) < '4' THEN label END) AS label
FROM deliveries LEFT JOIN last_verdicts USING (event_id)
WHERE well_formed AND span_kind = 'llm_call' AND output_payload.response_preview IS NOT NULL
GROUP BY event_id, output_payload.response_preview
