-- Silver once the built conversations are merged into it.
SELECT * FROM built_conversations
UNION ALL
SELECT * EXCLUDE (processed_at) FROM silver_conversations ANTI JOIN built_conversations USING (trace_id)
