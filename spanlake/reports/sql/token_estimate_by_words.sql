SELECT agent_name, count(*) AS calls, count(reported) AS metered_calls,
    coalesce(sum(reported), 0)::BIGINT AS reported_tokens,
    coalesce(sum(words) FILTER (reported IS NOT NULL), 0)::BIGINT AS metered_estimate,
    coalesce(sum(words) FILTER (reported IS NULL), 0)::BIGINT AS unmetered_estimate
FROM (
    SELECT agent_name, llm_usage.input_tokens AS reported, len(regexp_extract_all(
        concat_ws(' ', input_payload.system, input_payload.user_message), '[^\t-\r\x{85}\p{Z}]+')) AS words
    FROM spans WHERE span_kind = 'llm_call'
)
GROUP BY agent_name
