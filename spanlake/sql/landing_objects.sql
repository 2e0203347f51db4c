-- The landing lines that are exactly one JSON object.
SELECT file_path, line_no, CASE WHEN json_valid(line_text) AND NOT regexp_matches(
        regexp_replace(line_text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN line_text::JSON END AS doc
FROM landing_lines
WHERE json_type(doc) = 'OBJECT'
