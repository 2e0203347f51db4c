SELECT doc_id,
    len([value FOR value IN regexp_extract_all(whole,
        '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1)
        IF length(value) >= 6]) AS n_assign,
    len([value FOR value IN regexp_extract_all(whole, 'AKIA[A-Z0-9]+') IF length(value) >= 20]) AS n_access,
    len([value FOR value IN regexp_extract_all(whole, '[0-9a-f]+') IF length(value) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
