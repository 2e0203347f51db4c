SELECT event_id, input_payload.system,
    left(input_payload.user_message, 500) AS user_message,
    left(output_payload.response_preview, 500) AS response_preview,
    greatest(length(input_payload.user_message) - 500, 0)
        + greatest(length(output_payload.response_preview) - 500, 0) AS chars_removed
FROM spans
WHERE coalesce(input_payload.user_message, output_payload.response_preview) IS NOT NULL
