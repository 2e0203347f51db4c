SELECT *, sum(cost_usd) OVER (
    PARTITION BY customer_id, date_trunc('month', arrival_hour) ORDER BY arrival_hour) AS month_to_date_usd
FROM (
    SELECT customer_id, arrival_hour, count(*) AS calls, count(*) - count(prices.model) AS unpriced_calls,
        sum(coalesce(llm_usage.input_tokens * input_usd_per_m / 1e6, 0)
            + coalesce(llm_usage.output_tokens * output_usd_per_m / 1e6, 0)) AS cost_usd
    FROM live_spans LEFT JOIN model_prices prices ON prices.model = llm_usage.model
    WHERE span_kind = 'llm_call' AND llm_usage IS NOT NULL
    GROUP BY 1, 2
)
