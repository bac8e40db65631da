SELECT *, max(execution_started_at) OVER (PARTITION BY repo, branch, execution_id) AS started,
       try_cast(regexp_extract(timestamp, '^\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ) AS instant
FROM stored_commits
