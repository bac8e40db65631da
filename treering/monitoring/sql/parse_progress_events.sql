SELECT line_id, logged_at, string_split(j ->> 'event', '_')[3] AS event_type,
       j ->> 'execution_id' AS execution_id, j ->> 'repo' AS repo, j ->> 'branch' AS branch,
       j ->> 'commit_hash' AS commit_hash, j ->> 'commit_date' AS commit_date,
       unnest(from_json(j, '{"commit_index": "INT", "total_commits": "INT", "files_changed": "INT", "class_rows": "INT",
                             "method_rows": "INT", "file_rows": "INT", "duration_seconds": "DOUBLE"}'))
FROM (SELECT DISTINCT line_id, logged_at, CASE WHEN json_valid(line) THEN line END AS j FROM progress_log)
WHERE json_type(j, 'execution_id') = 'VARCHAR' AND (
    (j ->> 'event') = 'pipeline_commits_selected'
    OR (j ->> 'event') IN ('commit_analysis_started', 'commit_analysis_completed')
        AND json_type(j, 'commit_hash') = 'VARCHAR')
