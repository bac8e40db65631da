-- Each blob's text, rebuilt from the well-formed UTF-8 sequences in its bytes.
SELECT repo, blob_id, content, decode(unhex(array_to_string(regexp_extract_all(
    hex(content),
    '((?:[0-7].|(?:C[2-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).[89AB].'
        || '|(?:F0[9AB]|F[1-3][89AB]|F48).[89AB].[89AB].)+)|..',
    1), ''))) AS text
FROM (SELECT DISTINCT repo, blob_id, coalesce(content, ''::BLOB) AS content FROM source_blobs)
