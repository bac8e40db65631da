WITH events AS {{ monitoring/parse_progress_events }},
started AS (
    SELECT execution_id, commit_hash, max(logged_at) AS started_at, count(*) AS attempts
    FROM events WHERE event_type = 'started' GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY started_at DESC, commit_hash DESC) = 1 AS is_culprit,
       (SELECT epoch_us(max(logged_at)) FROM progress_log) - epoch_us(started_at) > 3600000000 AS timed_out
FROM started AS s
WHERE NOT EXISTS (
    FROM events AS c
    WHERE event_type = 'completed' AND c.execution_id = s.execution_id AND c.commit_hash = s.commit_hash
      AND logged_at >= started_at
)
