SELECT repo, blob_id,
       octet_length(content) AS size_bytes,
       octet_length(content) = strlen(text) AS valid_utf8,
       length(text) AS text_chars,
       octet_length(content) - strlen(text) AS dropped_bytes,
       sha256(text) AS text_sha256
FROM {{ analysis/blob_texts }}
