SELECT s.repo, s.branch, s.execution_id, s.commit_date, c.timestamp, s.commit_hash,
       total_files, total_classes, total_methods
FROM stored_commit_summary AS s
LEFT JOIN stored_commits AS c ON (s.repo, s.branch, s.commit_hash) = (c.repo, c.branch, c.commit_hash)
    AND s.execution_id IS NOT DISTINCT FROM c.execution_id
QUALIFY row_number() OVER (
    PARTITION BY s.repo, s.branch, s.execution_id
    ORDER BY s.commit_date DESC, c.timestamp DESC NULLS LAST, s.commit_hash DESC) = 1
