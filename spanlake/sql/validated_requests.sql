-- Every request with its decoded body and outcome. DuckDB's parser takes trailing commas and NaN.
WITH decoded AS (
    SELECT *, CASE WHEN is_base64_encoded
        THEN try(decode(from_base64(regexp_replace(body, '\s', '', 'g')))) ELSE body END AS text
    FROM ingest_requests
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN text::JSON END AS doc
    FROM decoded
)
SELECT *,
    list_filter(['trace_id', 'span_id', 'agent_name', 'span_kind', 'start_time'],
        lambda key: NOT list_contains(json_keys(doc), key)) AS absent,
    CASE WHEN doc IS NULL THEN 'invalid_json'
        WHEN len(absent) > 0 THEN 'invalid_event'
        WHEN json_type(doc, '$.trace_id') <> 'VARCHAR' OR (doc ->> 'trace_id') = '' THEN 'ingestion_failed'
        ELSE 'accepted' END AS outcome,
    list_bool_and(
        [(doc ->> path) IS NULL OR (json_type(doc, path) LIKE '%INT' AND try_cast(doc ->> path AS INT) IS NOT NULL)
            FOR path IN ['$.llm_usage.input_tokens', '$.llm_usage.output_tokens', '$.llm_usage.total_tokens']]
        || [coalesce(json_type(doc, path), 'NULL') IN ('NULL', 'OBJECT')
            FOR path IN ['$.llm_usage', '$.input_payload', '$.output_payload']]
        || [coalesce(json_type(doc, '$.llm_usage.cost_usd'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')]
    ) AS others_fit,
    others_fit AND ((doc ->> 'duration_ms') IS NULL
        OR (json_type(doc, '$.duration_ms') LIKE '%INT' AND try_cast(doc ->> 'duration_ms' AS INT) IS NOT NULL)) AS fits
FROM parsed
