SELECT doc ->> 'agent_name' AS agent_name, count(*) AS events, count(DISTINCT file_path) AS files
FROM landing_objects
GROUP BY 1
