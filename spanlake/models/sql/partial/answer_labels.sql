-- The answers that the classifier scores, with their split and label.
SELECT event_id,
    CASE WHEN label IS NULL THEN 'unlabelled' WHEN sha256(trace_id) < '4' THEN 'test' ELSE 'train' END AS split,
    label
FROM spans LEFT JOIN last_verdicts USING (event_id)
WHERE span_kind = 'llm_call' AND output_payload.response_preview IS NOT NULL
