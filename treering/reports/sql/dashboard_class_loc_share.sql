WITH sizes AS (
    SELECT repo, branch, commit_hash, class_name, coalesce(sum(loc), 0)::BIGINT AS loc
    FROM (
        SELECT DISTINCT repo, branch, execution_id, commit_hash, class_name
        FROM stored_class_metrics SEMI JOIN {{ reports/latest_execution }} USING (execution_id)
    )
    LEFT JOIN stored_method_metrics USING (repo, branch, execution_id, commit_hash, class_name)
    GROUP BY ALL
)
SELECT class_name, max(loc) AS peak_loc, peak_loc / nullif(sum(peak_loc) OVER (), 0) AS loc_share
FROM sizes GROUP BY class_name
