SELECT repo, branch, execution_id, count(*) OVER run AS commits,
       first(commit_hash) OVER run AS first_commit, commit_hash AS last_commit,
       total_loc::BIGINT - first(total_loc) OVER run AS loc_growth,
       total_classes::BIGINT - first(total_classes) OVER run AS class_growth,
       round(avg_wmc - first(avg_wmc) OVER run, 4) AS wmc_growth,
       max(max_cc) OVER run AS peak_cc, python_files / nullif(total_files, 0) AS python_share
FROM (
    SELECT *, max(execution_started_at) OVER (PARTITION BY repo, branch, execution_id) AS started
    FROM stored_commit_summary
)
WINDOW run AS (PARTITION BY repo, branch, execution_id ORDER BY commit_date, commit_hash)
QUALIFY row_number() OVER (
    PARTITION BY repo, branch
    ORDER BY started DESC NULLS LAST, execution_id DESC NULLS LAST, commit_date DESC, commit_hash DESC) = 1
