SELECT commit_hash, method_name, cc, loc, fanout, fanin
FROM stored_method_metrics SEMI JOIN {{ reports/latest_execution }} USING (execution_id)
