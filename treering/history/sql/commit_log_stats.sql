SELECT repo, branch, commit_hash, left(authored_at, 10) AS commit_date, authored_at AS timestamp,
       author, author_email, message, count(file_path) AS files_changed,
       coalesce(sum(insertions), 0)::BIGINT AS insertions, coalesce(sum(deletions), 0)::BIGINT AS deletions
FROM (SELECT DISTINCT * FROM git_commits) LEFT JOIN (SELECT DISTINCT * FROM file_changes) USING (repo, commit_hash)
GROUP BY ALL
