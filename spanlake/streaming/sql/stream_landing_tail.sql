WITH placed AS (
    SELECT file_path, line_no, line_text, row_number() OVER in_file AS position,
        sum(strlen(line_text) + 1) OVER in_file AS written,
        sum(strlen(line_text) + 1) OVER (PARTITION BY file_path) AS size
    FROM landing_lines WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
)
SELECT file_path, position,
    CASE WHEN written <= size // 3 THEN 1 WHEN written <= 2 * size // 3 THEN 2 ELSE 3 END AS load_no,
    if(doc IS NULL, 'quarantined', 'landed') AS fate, doc ->> 'event_id' AS event_id, doc ->> 'trace_id' AS trace_id,
    year, month, day, hour
FROM placed LEFT JOIN landed_lines USING (file_path, line_no)
WHERE trim(line_text, ' ') <> ''
