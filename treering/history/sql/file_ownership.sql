WITH log AS (
    SELECT DISTINCT repo, branch, commit_hash, committed_at, coalesce(nullif(
        translate(trim(author_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
    ), 'unknown') AS author
    FROM git_commits
), weights AS (
    SELECT repo, branch, file_path, author, count(*) AS changes,
           sum(coalesce(insertions, 0)::BIGINT + coalesce(deletions, 0)) AS weight
    FROM (SELECT DISTINCT * FROM file_changes) JOIN log USING (repo, commit_hash)
    GROUP BY ALL
), owned AS (
    SELECT repo, branch, file_path, count(author) AS authors,
           first(author ORDER BY weight DESC, changes DESC, author) AS owner,
           max(weight) / nullif(sum(weight), 0) AS owner_share
    FROM {{ history/branch_heads }}
    JOIN {{ analysis/tracked_files }} USING (repo, commit_hash)
    LEFT JOIN weights USING (repo, branch, file_path)
    GROUP BY ALL
)
SELECT *, (SELECT max(committed_at) FROM log WHERE log.repo = owned.repo AND author = owner) AS owner_last_active
FROM owned
