-- The latest decided review of each event.
SELECT event_id, arg_max(hallucinated, (reviewed_at, review_id)) AS label
FROM span_reviews
WHERE hallucinated IS NOT NULL
GROUP BY event_id
