-- What each Bronze hour holds once it is compacted.
SELECT year, month, day, hour, count(*) AS events, count(DISTINCT event_id) AS distinct_events,
    sum(llm_usage.total_tokens) AS total_tokens, 1 AS files_after
FROM bronze_events GROUP BY ALL
