WITH events AS {{ monitoring/parse_progress_events }}
SELECT s.line_id AS started_line_id, c.line_id AS completed_line_id, execution_id, commit_hash,
       s.logged_at AS started_at, c.logged_at AS completed_at,
       (epoch_us(c.logged_at) - epoch_us(s.logged_at)) / 1e6 AS elapsed_seconds,
       c.class_rows, c.method_rows, c.file_rows
FROM events AS s JOIN events AS c USING (execution_id, commit_hash)
WHERE s.event_type = 'started' AND c.event_type = 'completed' AND elapsed_seconds BETWEEN 0 AND 3600
