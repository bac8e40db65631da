WITH log AS (
    SELECT *, row_number() OVER (PARTITION BY repo, branch ORDER BY log_position, commit_hash) AS place
    FROM (SELECT DISTINCT * FROM git_commits)
), chosen AS (
    SELECT request_id, c.commit_hash, c.repo, c.branch, left(c.authored_at, 10) AS commit_date,
           row_number() OVER (PARTITION BY request_id ORDER BY c.place) AS commit_index
    FROM {{ plans/prepare_run_requests }} AS p
    JOIN run_requests AS r USING (request_id)
    JOIN log AS c ON c.repo = p.repo AND c.branch = r.branch
    LEFT JOIN log AS lo ON lo.repo = p.repo AND lo.branch = r.branch AND lo.commit_hash = from_commit
    LEFT JOIN log AS hi ON hi.repo = p.repo AND hi.branch = r.branch AND hi.commit_hash = to_commit
    WHERE status = 'accepted'
      AND (since_at IS NULL OR c.committed_at >= since_at) AND (until_at IS NULL OR c.committed_at <= until_at)
      AND (from_commit IS NULL OR c.place >= lo.place) AND (to_commit IS NULL OR c.place <= hi.place)
    QUALIFY commit_index <= greatest(max_commits, 1)
)
SELECT request_id, commit_hash, repo, branch, commit_index::INT AS commit_index,
       (count(*) OVER (PARTITION BY request_id))::INT AS total_commits, commit_date
FROM chosen
