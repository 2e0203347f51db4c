SELECT writer, count(*) AS traces,
    count(*) FILTER (has_root AND NOT has_failed_root) AS completed,
    count(*) FILTER (has_failed_root) AS errored,
    count(*) FILTER (NOT has_root) AS unfinished,
    sum(events)::BIGINT AS events
FROM (
    SELECT split_part(file_path, '/', 1) AS writer, doc ->> 'trace_id' AS trace_id, count(*) AS events,
        count(*) FILTER ((doc ->> 'span_kind') = 'conversation') > 0 AS has_root,
        count(*) FILTER ((doc ->> 'span_kind') = 'conversation' AND (doc ->> 'status') = 'error') > 0 AS has_failed_root
    FROM landing_objects
    GROUP BY 1, 2
)
WHERE trace_id IS NOT NULL
GROUP BY writer
