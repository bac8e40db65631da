SELECT repo, branch, first(commit_hash ORDER BY log_position DESC, commit_hash DESC) AS commit_hash
FROM git_commits GROUP BY ALL
