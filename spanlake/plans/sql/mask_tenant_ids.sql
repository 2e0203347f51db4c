SELECT trace_id, agent_name,
    CASE WHEN regexp_full_match(user_id_hashed, '[0-9a-f]{16}') THEN user_id_hashed
        ELSE sha256(user_id_hashed)[:16] END AS user_id_hashed,
    CASE WHEN regexp_full_match(customer_id, '[0-9a-f]{16}') THEN customer_id
        ELSE sha256(customer_id)[:16] END AS customer_id,
    total_cost_usd
FROM silver_conversations
