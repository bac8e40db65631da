SELECT execution_id, min(repo) AS repo, max(total_commits) AS total_commits,
       count(*) FILTER (event_type = 'selected') AS attempts,
       count(DISTINCT commit_hash) FILTER (event_type = 'started') AS commits_started,
       count(DISTINCT commit_hash) FILTER (event_type = 'completed') AS commits_completed,
       min(logged_at) AS first_event_at, max(logged_at) AS last_event_at,
       CASE WHEN commits_completed >= max(total_commits) THEN 'complete' ELSE 'incomplete' END AS status
FROM {{ monitoring/parse_progress_events }}
GROUP BY execution_id
