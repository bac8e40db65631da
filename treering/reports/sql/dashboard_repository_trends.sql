SELECT commit_date, avg(avg_wmc) AS avg_wmc, max(max_cc) AS peak_cc, sum(total_loc)::BIGINT AS total_loc,
       max(total_classes) AS max_classes, max(total_methods) AS max_methods, max(total_files) AS max_files,
       max(total_loc) AS max_loc
FROM stored_commit_summary SEMI JOIN {{ reports/latest_execution }} USING (execution_id)
GROUP BY commit_date
