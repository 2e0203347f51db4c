SELECT agent_name, count(*) AS events FROM bronze_events WHERE year = 2026 GROUP BY ALL
