-- Doubling the characters between words lets each match start with a separator of its own.
WITH spaced AS (
    SELECT repo, blob_id, ' ' || regexp_replace(
        regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\pZ]', ' ', 'g'), '[^\pL\pN_]', '\0\0', 'g') || ' ' AS text
    FROM {{ analysis/blob_texts }}
), files AS (
    FROM {{ analysis/tracked_files }} WHERE language IN ('java', 'javascript', 'typescript', 'csharp', 'go', 'rust')
), declared AS (
    SELECT DISTINCT repo, blob_id, language, unnest(regexp_extract_all(text, '[^\pL\pN_]' || CASE language
        WHEN 'go' THEN 'type +([A-Za-z_][\pL\pN_]*) +struct[^\pL\pN_]'
        WHEN 'rust' THEN 'struct +([A-Za-z_][\pL\pN_]*)'
        ELSE 'class +([A-Za-z_][\pL\pN_]*)' END, 1)) AS simple_name
    FROM spaced JOIN (SELECT DISTINCT repo, blob_id, language FROM files) USING (repo, blob_id)
)
SELECT repo, commit_hash, file_path, simple_name, file_path || '.' || simple_name AS class_name, language,
       (count(*) OVER (PARTITION BY repo, commit_hash, simple_name))::INT AS candidates,
       candidates = 1 AS is_unique
FROM files JOIN declared USING (repo, blob_id, language)
