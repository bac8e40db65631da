SELECT class_name, max(wmc) AS peak_wmc, max(fanin) AS peak_fanin, max(rfc) AS peak_rfc,
       peak_wmc / nullif(sum(peak_wmc) OVER (), 0) AS wmc_share
FROM stored_class_metrics SEMI JOIN {{ reports/latest_execution }} USING (execution_id)
GROUP BY class_name
