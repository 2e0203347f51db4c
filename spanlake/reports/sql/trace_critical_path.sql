WITH RECURSIVE timed AS (
    SELECT *, epoch_us(end_ts) - epoch_us(start_ts) AS total_us FROM nodes WHERE end_ts > start_ts
), predecessors AS (
    SELECT later.trace_id, later.span_id, first(earlier.span_id ORDER BY earlier.end_ts DESC, earlier.span_id) AS next_id
    FROM timed later JOIN timed earlier ON earlier.trace_id = later.trace_id
        AND earlier.parent_span_id = later.parent_span_id AND earlier.end_ts <= later.start_ts
    GROUP BY 1, 2
), picks AS (
    SELECT trace_id, first(span_id ORDER BY end_ts DESC, span_id) AS span_id
    FROM timed WHERE parent_span_id IS NOT NULL GROUP BY trace_id, parent_span_id
    UNION ALL
    SELECT trace_id, next_id FROM picks JOIN predecessors USING (trace_id, span_id)
), picked AS (
    SELECT * FROM timed JOIN picks USING (trace_id, span_id)
), on_path AS (
    SELECT trace_id, span_id, span_id AS root_span_id, span_name, 0 AS depth, total_us
    FROM timed WHERE span_kind = 'conversation' AND parent_span_id IS NULL
    UNION ALL
    SELECT picked.trace_id, picked.span_id, root_span_id, picked.span_name, depth + 1, picked.total_us
    FROM on_path JOIN picked ON picked.trace_id = on_path.trace_id AND picked.parent_span_id = on_path.span_id
)
SELECT *, (total_us - coalesce((SELECT sum(picked.total_us) FROM picked
    WHERE picked.trace_id = on_path.trace_id AND picked.parent_span_id = on_path.span_id), 0))::BIGINT AS own_us
FROM on_path
