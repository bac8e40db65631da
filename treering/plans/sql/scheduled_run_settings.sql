SELECT bucket, request_id, project, environment, repo_url, branch, max_commits,
       'stepfunctions' AS execution_mode, false AS write_json, false AS write_csv, true AS write_parquet
FROM run_requests JOIN (SELECT request_id, status FROM {{ plans/prepare_run_requests }}) USING (request_id)
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY submitted_at DESC, request_id DESC) = 1
