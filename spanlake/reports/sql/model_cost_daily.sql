SELECT *, list_cost_usd / nullif(sum(list_cost_usd) OVER (PARTITION BY day_bucket), 0) AS share_of_day
FROM (
    SELECT start_ts::DATE AS day_bucket, llm_usage.model, count(*) AS calls,
        coalesce(sum(llm_usage.input_tokens), 0)::BIGINT AS input_tokens,
        coalesce(sum(llm_usage.output_tokens), 0)::BIGINT AS output_tokens,
        coalesce(sum(llm_usage.cost_usd), 0) AS reported_cost_usd,
        count(prices.model) > 0 AS priced,
        sum(coalesce(llm_usage.input_tokens * input_usd_per_m / 1e6, 0)
            + coalesce(llm_usage.output_tokens * output_usd_per_m / 1e6, 0)) AS list_cost_usd
    FROM spans LEFT JOIN model_prices prices ON prices.model = llm_usage.model
    WHERE span_kind = 'llm_call' AND llm_usage IS NOT NULL AND start_ts IS NOT NULL
    GROUP BY 1, 2
)
