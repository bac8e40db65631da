WITH RECURSIVE changes AS (SELECT DISTINCT * FROM file_changes),
links AS (
    SELECT repo, unnest([old_path, file_path]) AS relative, unnest([file_path, old_path]) AS neighbour
    FROM changes WHERE change_type = 'rename' AND old_path IS NOT NULL
), relatives AS (
    SELECT repo, file_path, file_path AS relative
    FROM (SELECT repo, file_path FROM changes UNION SELECT repo, relative FROM links)
    UNION
    SELECT repo, file_path, neighbour FROM relatives JOIN links USING (repo, relative)
), paths AS (
    SELECT repo, file_path, min(relative) AS lineage_id, count(*) AS lineage_paths FROM relatives GROUP BY ALL
)
FROM paths JOIN (
    SELECT repo, lineage_id, count(DISTINCT commit_hash) AS lineage_commits,
           sum(coalesce(insertions, 0)::BIGINT + coalesce(deletions, 0))::BIGINT AS lineage_churn
    FROM paths LEFT JOIN changes USING (repo, file_path) GROUP BY ALL
) USING (repo, lineage_id)
