SELECT language, class_name, max(wmc) AS wmc, max(fanin) AS fanin, max(cbo) AS cbo, max(rfc) AS rfc, max(lcom) AS lcom
FROM stored_class_metrics SEMI JOIN {{ reports/latest_execution }} USING (execution_id)
GROUP BY ALL
