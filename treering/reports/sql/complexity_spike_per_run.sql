SELECT repo, branch, execution_id, max_cc, total_loc, commit_hash
FROM stored_commit_summary
QUALIFY row_number() OVER (
    PARTITION BY repo, branch, execution_id ORDER BY max_cc DESC, total_loc DESC, commit_hash DESC) = 1
