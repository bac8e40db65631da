SELECT execution_id, max(execution_started_at) AS execution_started_at
FROM stored_commit_summary
WHERE execution_id IS NOT NULL
GROUP BY execution_id
ORDER BY 2 DESC NULLS LAST, 1 DESC
LIMIT 1
