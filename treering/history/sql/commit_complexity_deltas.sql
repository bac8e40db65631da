WITH files AS {{ analysis/file_metrics }},
steps AS (
    FROM (SELECT DISTINCT repo, branch, commit_hash, parents[1] AS parent_hash FROM git_commits)
    WHERE (repo, commit_hash) IN (SELECT (repo, commit_hash) FROM files)
      AND (parent_hash IS NULL OR (repo, parent_hash) IN (SELECT (repo, commit_hash) FROM files))
), deltas AS (
    SELECT repo, branch, commit_hash, parent_hash, file_path, sum(signal)::BIGINT AS delta
    FROM (
        SELECT s.*, file_path, complexity_signal AS signal FROM steps AS s JOIN files USING (repo, commit_hash)
        UNION ALL
        SELECT s.*, file_path, -complexity_signal
        FROM steps AS s JOIN files AS f ON f.repo = s.repo AND f.commit_hash = s.parent_hash
    ) GROUP BY ALL
)
SELECT repo, branch, commit_hash, parent_hash,
       coalesce(sum(delta) FILTER (delta > 0), 0)::BIGINT AS complexity_added,
       coalesce(sum(-delta) FILTER (delta < 0), 0)::BIGINT AS complexity_removed,
       count(*) FILTER (delta > 0) AS files_raised, count(*) FILTER (delta < 0) AS files_lowered,
       first(file_path ORDER BY delta DESC, file_path) FILTER (delta > 0) AS worst_file
FROM deltas GROUP BY ALL
