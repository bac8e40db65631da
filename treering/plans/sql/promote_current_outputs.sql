WITH everything AS (
    SELECT *, true AS is_commit FROM stored_commits
    UNION ALL BY NAME FROM stored_commit_summary UNION ALL BY NAME FROM stored_file_metrics
    UNION ALL BY NAME FROM stored_class_metrics UNION ALL BY NAME FROM stored_method_metrics
), runs AS (
    SELECT repo, branch, execution_id, count(is_commit) AS raw_documents, count(*) AS table_rows,
           row_number() OVER (
               PARTITION BY repo, branch ORDER BY max(execution_started_at) NULLS FIRST, execution_id NULLS FIRST
           ) AS place
    FROM everything GROUP BY repo, branch, execution_id
), audited AS (
    SELECT r.*, max(place) FILTER (f.repo IS NULL) OVER (PARTITION BY r.repo, r.branch) AS current_place
    FROM runs AS r
    LEFT JOIN (SELECT DISTINCT repo, branch, execution_id FROM {{ reports/audit_stored_snapshots }}) AS f
        ON f.repo = r.repo AND f.branch = r.branch AND f.execution_id IS NOT DISTINCT FROM r.execution_id
)
SELECT repo, branch, execution_id,
       CASE WHEN place = current_place THEN 'current' WHEN place < current_place THEN 'expirable' ELSE 'held' END AS status,
       raw_documents, table_rows
FROM audited
