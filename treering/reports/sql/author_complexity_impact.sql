WITH newest AS (
    FROM {{ reports/dated_commits }}
    QUALIFY rank() OVER (PARTITION BY repo, branch ORDER BY started DESC NULLS LAST, execution_id DESC NULLS LAST) = 1
), steps AS (
    SELECT c.*,
           coalesce(avg_wmc - lag(avg_wmc) OVER (PARTITION BY c.repo, c.branch ORDER BY instant, c.commit_hash), 0)
               AS step
    FROM newest AS c
    JOIN stored_commit_summary AS s ON (s.repo, s.branch, s.commit_hash) = (c.repo, c.branch, c.commit_hash)
        AND s.execution_id IS NOT DISTINCT FROM c.execution_id
    WHERE instant IS NOT NULL
)
SELECT repo, branch,
       coalesce(nullif(translate(
           trim(author_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
       ), ''), 'unknown') AS author_key,
       count(*) AS commits, sum(insertions::BIGINT + deletions)::BIGINT AS churn,
       count(*) FILTER (step > 0) AS raising_commits, count(*) FILTER (step < 0) AS lowering_commits,
       round(sum(step), 4) AS wmc_change
FROM steps GROUP BY ALL
