SELECT commit_hash, class_name, lcom, cbo, wmc, fanin
FROM stored_class_metrics SEMI JOIN {{ reports/latest_execution }} USING (execution_id)
