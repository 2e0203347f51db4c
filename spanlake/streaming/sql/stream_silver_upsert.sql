SELECT * FROM built_conversations
