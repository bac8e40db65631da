WITH events AS {{ monitoring/parse_progress_events }}
SELECT line_id, execution_id, repo, commit_hash, commit_index, logged_at AS started_at,
       logged_at + INTERVAL 3600 SECONDS AS deadline
FROM events
WHERE event_type = 'started' AND deadline < (SELECT max(logged_at) FROM events)
  AND line_id NOT IN (SELECT started_line_id FROM {{ streaming/stream_commit_durations }})
