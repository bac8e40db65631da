WITH log AS (
    SELECT *, row_number() OVER (PARTITION BY repo, branch ORDER BY log_position, commit_hash) AS number,
           count(*) OVER (PARTITION BY repo, branch) AS commits
    FROM (SELECT DISTINCT repo, branch, commit_hash, log_position FROM git_commits)
), held AS (
    SELECT *, number - row_number() OVER (PARTITION BY repo, branch, file_path, blob_id ORDER BY number) AS stretch
    FROM log JOIN {{ analysis/file_metrics }} USING (repo, commit_hash)
    JOIN (SELECT DISTINCT * FROM tree_entries) USING (repo, commit_hash, file_path)
)
SELECT repo, branch, file_path, min(number)::INT AS from_index, max(number)::INT AS to_index,
       arg_min(commit_hash, number) AS from_commit, arg_max(commit_hash, number) AS to_commit, blob_id,
       CASE WHEN max(number) = commits THEN 'current'
            WHEN lead(min(number)) OVER (PARTITION BY repo, branch, file_path ORDER BY min(number)) = max(number) + 1
            THEN 'modified' ELSE 'removed' END AS end_reason,
       loc, complexity_signal
FROM held GROUP BY repo, branch, file_path, blob_id, stretch, commits, loc, complexity_signal
