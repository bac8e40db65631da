SELECT 'json' AS file_format, * FROM stored_commits
UNION ALL
SELECT 'csv', nullif(COLUMNS(* EXCLUDE (files_changed, insertions, deletions)), ''),
       files_changed, insertions, deletions
FROM stored_commits
