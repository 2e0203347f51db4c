-- Each undelivered request with each masked user id that its body gives.
SELECT DISTINCT request_id, if(regexp_full_match(id, '[0-9a-f]{16}'), id, sha256(id)[:16]) AS user_id_hashed
FROM (
    SELECT request_id, try(('"' || quoted[2:-2] || '"')::JSON ->> '$') AS id
    FROM (
        SELECT request_id, unnest(regexp_extract_all(
            coalesce(try(decode(from_base64(regexp_replace(body, '\s', '', 'g')))), body),
            '(?:"user_id_hashed"|''user_id_hashed'')\s*:\s*("(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*'')', 1)) AS quoted
        FROM validated_requests WHERE outcome <> 'accepted' OR NOT fits
    )
)
