WITH differences AS (
    SELECT repo, branch, execution_id, commit_hash,
           count(timestamp) - 1 AS missing_commit,
           count(total_files) - 1 AS missing_summary,
           count(file_path) - max(total_files) AS file_count,
           count(wmc) - max(total_classes) AS class_count,
           count(cc) - max(total_methods) AS method_count,
           coalesce(sum(loc) FILTER (table_name = 'file_metrics'), 0)::BIGINT - max(total_loc) AS loc_total
    FROM {{ reports/stored_rows }} GROUP BY ALL
)
FROM differences
UNPIVOT (difference FOR problem IN (missing_commit, missing_summary, file_count, class_count, method_count, loc_total))
WHERE difference <> 0
