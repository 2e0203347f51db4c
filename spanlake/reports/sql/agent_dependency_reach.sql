WITH RECURSIVE calls AS (
    SELECT child.customer_id, parent.agent_name AS caller, child.agent_name AS callee, count(*) AS links
    FROM nodes child JOIN nodes parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
    WHERE parent.agent_name <> child.agent_name GROUP BY ALL
), routes AS (
    SELECT customer_id, caller, callee, 1 AS hops, links FROM calls
    UNION
    SELECT routes.customer_id, routes.caller, calls.callee, hops + 1, 0
    FROM routes JOIN calls ON calls.customer_id IS NOT DISTINCT FROM routes.customer_id AND calls.caller = routes.callee
    WHERE hops < (SELECT count(DISTINCT callee) FROM calls)
)
SELECT customer_id, caller AS agent_name, callee AS depends_on, min(hops) AS hops, max(links) AS direct_calls
FROM routes
WHERE caller <> callee
GROUP BY 1, 2, 3
