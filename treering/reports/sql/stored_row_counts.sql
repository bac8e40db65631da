SELECT table_name, count(repo) AS row_count, count(DISTINCT repo) AS repos, count(DISTINCT execution_id) AS executions,
       count(repo) - count(execution_id) AS rows_without_execution
FROM (SELECT unnest(['commits', 'commit_summary', 'file_metrics', 'class_metrics', 'method_metrics']) AS table_name)
LEFT JOIN {{ reports/stored_rows }} USING (table_name)
GROUP BY table_name
