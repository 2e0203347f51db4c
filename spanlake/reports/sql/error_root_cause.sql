WITH RECURSIVE blamed AS (
    SELECT * FROM nodes WHERE failed
    QUALIFY row_number() OVER (PARTITION BY trace_id, parent_span_id ORDER BY end_ts DESC NULLS LAST, span_id) = 1
), descent AS (
    SELECT trace_id, span_id AS root_span_id, span_id, 0 AS depth
    FROM nodes WHERE failed AND span_kind = 'conversation' AND parent_span_id IS NULL
    UNION ALL
    SELECT blamed.trace_id, root_span_id, blamed.span_id, depth + 1
    FROM descent JOIN blamed ON blamed.trace_id = descent.trace_id AND blamed.parent_span_id = descent.span_id
)
SELECT trace_id, root_span_id, span_id AS origin_span_id, agent_name AS origin_agent_name,
    span_kind AS origin_span_kind, span_name AS origin_span_name, error_message AS origin_error_message, depth
FROM descent JOIN nodes USING (trace_id, span_id)
QUALIFY depth = max(depth) OVER (PARTITION BY trace_id, root_span_id)
