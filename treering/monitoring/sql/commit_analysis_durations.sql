WITH events AS {{ monitoring/parse_progress_events }}
SELECT c.line_id, execution_id, c.repo, commit_hash, max(s.logged_at) AS started_at, c.logged_at AS completed_at,
       count(*) AS attempts, min(epoch_us(c.logged_at) - epoch_us(s.logged_at)) / 1e6 AS elapsed_seconds,
       c.duration_seconds, c.class_rows, c.method_rows, c.file_rows
FROM events AS c JOIN events AS s USING (execution_id, commit_hash)
WHERE c.event_type = 'completed' AND s.event_type = 'started' AND s.logged_at <= c.logged_at
GROUP BY ALL
