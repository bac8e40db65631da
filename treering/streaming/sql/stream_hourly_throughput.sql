SELECT to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (NOT done) AS commits_started, count(*) FILTER (done) AS commits_completed,
       coalesce(sum(list_sum([class_rows, method_rows, file_rows])) FILTER (done), 0)::BIGINT AS rows_produced,
       coalesce(sum(duration_seconds) FILTER (done), 0) AS busy_seconds,
       max(duration_seconds) FILTER (done) AS slowest_seconds
FROM (SELECT *, event_type = 'completed' AS done FROM {{ monitoring/parse_progress_events }})
WHERE event_type <> 'selected'
GROUP BY hour_start
