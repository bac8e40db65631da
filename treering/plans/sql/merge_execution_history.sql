SELECT * EXCLUDE (execution_started_at, started),
       dense_rank() OVER (PARTITION BY repo, branch, commit_hash ORDER BY started NULLS FIRST, execution_id NULLS FIRST)
           AS runs_seen
FROM (
    SELECT *, max(execution_started_at) OVER (PARTITION BY repo, branch, execution_id) AS started
    FROM stored_class_metrics
)
QUALIFY rank() OVER (
    PARTITION BY repo, branch, commit_hash ORDER BY started DESC NULLS LAST, execution_id DESC NULLS LAST) = 1
