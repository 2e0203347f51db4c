-- The landing lines that reach Bronze.
SELECT file_path, line_no, doc,
    folder.y::INT AS year, folder.m::INT AS month, folder.d::INT AS day, folder.h::INT AS hour
FROM (
    SELECT *, regexp_extract('/' || file_path, '/year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)/',
        ['y', 'm', 'd', 'h']) AS folder
    FROM landing_objects
)
WHERE folder.y <> '' AND list_bool_and(
        [(doc ->> path) IS NULL OR (json_type(doc, path) LIKE '%INT' AND try_cast(doc ->> path AS INT) IS NOT NULL)
            FOR path IN ['$.duration_ms', '$.llm_usage.input_tokens', '$.llm_usage.output_tokens',
                '$.llm_usage.total_tokens']]
        || [coalesce(json_type(doc, path), 'NULL') IN ('NULL', 'OBJECT')
            FOR path IN ['$.llm_usage', '$.input_payload', '$.output_payload']]
        || [coalesce(json_type(doc, '$.llm_usage.cost_usd'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')]
    )
