WITH RECURSIVE descent AS (
    SELECT trace_id, span_id, CASE WHEN parent_span_id IS NULL THEN 'rooted' ELSE 'detached' END AS state,
        span_id AS top_span_id, 0 AS depth, coalesce(span_name, '?') AS name_path
    FROM nodes node
    WHERE NOT EXISTS (
        SELECT 1 FROM nodes parent WHERE parent.trace_id = node.trace_id AND parent.span_id = node.parent_span_id)
    UNION ALL
    SELECT child.trace_id, child.span_id, state, top_span_id, depth + 1, name_path || '>' || coalesce(span_name, '?')
    FROM descent JOIN nodes child ON child.trace_id = descent.trace_id AND child.parent_span_id = descent.span_id
)
SELECT trace_id, span_id, coalesce(state, 'cyclic') AS state, top_span_id, depth, name_path
FROM nodes LEFT JOIN descent USING (trace_id, span_id)
