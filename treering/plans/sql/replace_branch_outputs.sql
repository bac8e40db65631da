WITH newest AS (
    FROM (
        SELECT *, max(execution_started_at) OVER (PARTITION BY repo, branch, execution_id) AS started
        FROM stored_file_metrics
    )
    QUALIFY rank() OVER (PARTITION BY repo, branch ORDER BY started DESC NULLS LAST, execution_id DESC NULLS LAST) = 1
)
SELECT repo, branch, execution_id, language,
       count(DISTINCT commit_hash) AS commits, count(*) AS file_rows, sum(lloc)::BIGINT AS total_lloc
FROM newest GROUP BY ALL
