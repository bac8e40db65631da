SELECT repo, file_path, language, count(DISTINCT commit_hash) AS snapshots, count(DISTINCT blob_id) AS versions
FROM {{ analysis/tracked_files }}
GROUP BY ALL
