SELECT node.trace_id, node.span_id, node.span_kind,
    CASE WHEN node.parent_span_id IS NULL THEN 'top' WHEN node.parent_span_id = node.span_id THEN 'self'
        WHEN parent.span_id IS NOT NULL THEN 'linked' ELSE 'orphan' END AS link,
    CASE WHEN link = 'linked' THEN parent.span_kind END AS parent_kind,
    (SELECT count(*) FROM nodes child WHERE child.trace_id = node.trace_id
        AND child.parent_span_id = node.span_id AND child.span_id <> child.parent_span_id) AS child_count
FROM nodes node
LEFT JOIN nodes parent ON parent.trace_id = node.trace_id AND parent.span_id = node.parent_span_id
