-- Every Bronze row with the defaults filled in, apart from new ids.
SELECT event_id AS given_event_id, span_id AS given_span_id, trace_id,
    coalesce(agent_version, '1.0.0') AS agent_version, coalesce(status, 'ok') AS status,
    coalesce(customer_id, 'demo-customer-001') AS customer_id, coalesce(sdk_version, '0.1.0') AS sdk_version,
    coalesce(ingested_at, printf('%04d-%02d-%02dT%02d:00:00Z', year, month, day, hour)) AS ingested_at,
    CASE WHEN llm_usage IS NOT NULL THEN coalesce(llm_usage.input_tokens, 0) END AS input_tokens,
    CASE WHEN llm_usage IS NOT NULL THEN coalesce(llm_usage.output_tokens, 0) END AS output_tokens,
    CASE WHEN llm_usage IS NOT NULL THEN coalesce(llm_usage.total_tokens, 0) END AS total_tokens,
    CASE WHEN llm_usage IS NOT NULL THEN coalesce(llm_usage.cost_usd, 0) END AS cost_usd
FROM bronze_events
