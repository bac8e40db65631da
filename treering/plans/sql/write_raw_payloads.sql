SELECT repo, branch, execution_id, commit_hash, count(language) AS entries,
       coalesce(sum(wmc), 0)::BIGINT AS wmc_sum, coalesce(sum(cc), 0)::BIGINT AS cc_sum,
       coalesce(sum(lloc) FILTER (table_name = 'file_metrics'), 0)::BIGINT AS lloc_sum,
       bool_or(table_name = 'commit_summary') AS has_summary
FROM {{ reports/stored_rows }}
GROUP BY repo, branch, execution_id, commit_hash
HAVING bool_or(table_name = 'commits')
