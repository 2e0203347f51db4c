WITH RECURSIVE subtrees AS (
    SELECT trace_id, span_id AS top_id, agent_name AS top_agent, span_kind AS top_kind, span_id
    FROM nodes WHERE span_kind IN ('conversation', 'agent_run')
    UNION
    SELECT child.trace_id, top_id, top_agent, top_kind, child.span_id
    FROM subtrees JOIN nodes child ON child.trace_id = subtrees.trace_id AND child.parent_span_id = subtrees.span_id
)
SELECT trace_id, top_id AS span_id, top_agent AS agent_name, top_kind AS span_kind, count(*) AS spans,
    count(*) FILTER (is_call) AS llm_calls,
    coalesce(sum(llm_usage.total_tokens) FILTER (is_call), 0)::BIGINT AS total_tokens,
    coalesce(sum(llm_usage.cost_usd) FILTER (is_call), 0) AS cost_usd,
    coalesce(sum(llm_usage.cost_usd) FILTER (is_call AND parent_span_id = top_id), 0) AS direct_cost_usd
FROM subtrees JOIN (SELECT *, span_kind = 'llm_call' AS is_call FROM nodes) USING (trace_id, span_id)
GROUP BY trace_id, top_id, top_agent, top_kind
