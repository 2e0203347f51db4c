WITH verdicts AS (
    SELECT event_id, first(hallucinated ORDER BY reviewed_at DESC, review_id DESC) AS verdict
    FROM span_reviews WHERE hallucinated IS NOT NULL GROUP BY event_id
)
SELECT agent_name, llm_usage.model, start_ts::DATE AS day_bucket, count(*) AS answers, count(verdict) AS reviewed,
    count(*) FILTER (verdict) AS hallucinated, avg(verdict::INT) AS hallucination_rate
FROM spans LEFT JOIN verdicts USING (event_id)
WHERE span_kind = 'llm_call' AND output_payload.response_preview IS NOT NULL AND start_ts IS NOT NULL
GROUP BY 1, 2, 3
