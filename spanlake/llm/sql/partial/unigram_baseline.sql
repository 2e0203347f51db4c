WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents),
folds AS (
    -- The CRC-32 of the id as text, bit by bit.
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten([[(ascii(digit) >> bit & 1)::BIGINT FOR bit IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
        lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295)) % 7 = 2 AS held_out
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens JOIN folds USING (doc_id) WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
