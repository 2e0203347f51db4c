SELECT doc_id, sha256(coalesce(text, '')) AS decoded_sha256 FROM documents
