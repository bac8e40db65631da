WITH changes AS (
    SELECT *, count(*) OVER (PARTITION BY repo, file_path) AS commits FROM (SELECT DISTINCT * FROM file_changes)
)
SELECT repo, a.file_path AS file_a, b.file_path AS file_b, count(*) AS shared_commits,
       a.commits AS commits_a, b.commits AS commits_b, count(*) / (a.commits + b.commits - count(*)) AS coupling
FROM changes AS a JOIN changes AS b USING (repo, commit_hash)
WHERE a.file_path < b.file_path
GROUP BY repo, a.file_path, b.file_path, a.commits, b.commits
HAVING count(*) >= 3
