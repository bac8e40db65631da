SELECT 'commits' AS table_name, * FROM stored_commits
UNION ALL BY NAME SELECT 'commit_summary' AS table_name, * FROM stored_commit_summary
UNION ALL BY NAME SELECT 'file_metrics' AS table_name, * FROM stored_file_metrics
UNION ALL BY NAME SELECT 'class_metrics' AS table_name, * FROM stored_class_metrics
UNION ALL BY NAME SELECT 'method_metrics' AS table_name, * FROM stored_method_metrics
