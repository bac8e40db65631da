SELECT language, class_name, method_name,
       max(cc) AS cc, max(loc) AS loc, max(fanin) AS fanin, max(fanout) AS fanout, max(parameters) AS parameters
FROM stored_method_metrics SEMI JOIN {{ reports/latest_execution }} USING (execution_id)
GROUP BY ALL
