SELECT method_name, max(parameters) AS peak_parameters, max(fanin) AS peak_fanin,
       max(cc) AS peak_cc, max(loc) AS peak_loc,
       peak_cc / nullif(sum(peak_cc) OVER (), 0) AS cc_share, peak_loc / nullif(sum(peak_loc) OVER (), 0) AS loc_share
FROM stored_method_metrics SEMI JOIN {{ reports/latest_execution }} USING (execution_id)
GROUP BY method_name
