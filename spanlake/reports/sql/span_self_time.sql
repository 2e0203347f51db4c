WITH timed AS (
    SELECT trace_id, span_id, parent_span_id, epoch_us(start_ts) AS begins, epoch_us(end_ts) AS ends
    FROM nodes WHERE end_ts >= start_ts
), edges AS (
    SELECT parent.trace_id, parent.span_id, unnest([1, -1]) AS change,
        least(greatest(unnest([child.begins, child.ends]), parent.begins), parent.ends) AS moment
    FROM timed parent JOIN timed child ON child.trace_id = parent.trace_id
        AND child.parent_span_id = parent.span_id AND child.span_id <> parent.span_id
), pieces AS (
    SELECT *, sum(change) OVER sweep AS running, lead(moment) OVER sweep - moment AS length
    FROM edges WINDOW sweep AS (PARTITION BY trace_id, span_id ORDER BY moment)
)
SELECT trace_id, span_id, count(change) // 2 AS children, ends - begins AS total_us,
    coalesce(sum(length) FILTER (running > 0), 0)::BIGINT AS covered_us, total_us - covered_us AS self_us
FROM timed LEFT JOIN pieces USING (trace_id, span_id)
GROUP BY trace_id, span_id, begins, ends
