SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
    nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type
FROM pages
