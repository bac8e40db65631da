WITH scored AS (
    SELECT repo, branch, file_path, language, loc, complexity_signal, count(change_type) AS change_count,
           sum(coalesce(insertions, 0)::BIGINT + coalesce(deletions, 0))::BIGINT AS churn
    FROM {{ history/branch_heads }}
    JOIN {{ analysis/file_metrics }} USING (repo, commit_hash)
    LEFT JOIN (SELECT DISTINCT branch, f.* FROM file_changes AS f JOIN git_commits USING (repo, commit_hash))
        USING (repo, branch, file_path)
    GROUP BY ALL
)
SELECT *, change_count * complexity_signal AS hotspot_score,
       (row_number() OVER (PARTITION BY repo, branch ORDER BY hotspot_score DESC, churn DESC, file_path))::INT AS place
FROM scored
