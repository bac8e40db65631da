WITH steps AS (
    SELECT repo, branch, execution_id, commit_hash,
           lag(commit_hash) OVER (PARTITION BY repo, branch, execution_id ORDER BY instant, commit_hash)
               AS previous_commit
    FROM {{ reports/dated_commits }}
    WHERE instant IS NOT NULL
    QUALIFY previous_commit IS NOT NULL
), states AS (
    SELECT repo, branch, execution_id, commit_hash, class_name, [max(wmc), max(fanin), max(cbo)]::BIGINT[] AS state
    FROM stored_class_metrics GROUP BY ALL
), compared AS (
    SELECT s.*, class_name,
           max(state) FILTER (c.commit_hash = s.commit_hash) AS now,
           max(state) FILTER (c.commit_hash = previous_commit) AS earlier
    FROM steps AS s
    JOIN states AS c ON (s.repo, s.branch) = (c.repo, c.branch) AND s.execution_id IS NOT DISTINCT FROM c.execution_id
        AND c.commit_hash IN (s.commit_hash, previous_commit)
    GROUP BY ALL
)
SELECT repo, branch, execution_id, commit_hash, class_name, previous_commit,
       CASE WHEN earlier IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(now[1], 0) - coalesce(earlier[1], 0) AS wmc_delta,
       coalesce(now[2], 0) - coalesce(earlier[2], 0) AS fanin_delta,
       coalesce(now[3], 0) - coalesce(earlier[3], 0) AS cbo_delta
FROM compared
WHERE now IS DISTINCT FROM earlier
