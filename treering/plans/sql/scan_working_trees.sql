SELECT DISTINCT repo, commit_hash, file_path,
       coalesce(octet_length(content), 0) AS size_bytes, sha256(coalesce(content, ''::BLOB)) AS sha256
FROM {{ history/branch_heads }}
JOIN {{ analysis/tracked_files }} USING (repo, commit_hash)
LEFT JOIN source_blobs USING (repo, blob_id)
