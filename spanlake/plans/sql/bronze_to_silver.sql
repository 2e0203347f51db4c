SELECT * FROM merged_conversations
