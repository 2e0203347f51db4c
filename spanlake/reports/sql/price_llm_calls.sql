SELECT event_id, llm_usage.model, prices.model IS NOT NULL AS priced,
    coalesce(llm_usage.input_tokens, 0)::BIGINT + coalesce(llm_usage.output_tokens, 0) AS total_tokens,
    coalesce(llm_usage.input_tokens * input_usd_per_m / 1e6, 0)
            + coalesce(llm_usage.output_tokens * output_usd_per_m / 1e6, 0) AS cost_usd,
    llm_usage.cost_usd AS reported_cost_usd,
    coalesce(abs(reported_cost_usd - cost_usd) > 1e-9, true) AS cost_differs,
    llm_usage.total_tokens IS DISTINCT FROM total_tokens AS total_differs
FROM spans LEFT JOIN model_prices prices ON prices.model = llm_usage.model
WHERE span_kind = 'llm_call' AND llm_usage IS NOT NULL
