SELECT language, metric, count(*) AS row_count, max(value) AS max_value,
       quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.9) AS p90, quantile_disc(value, 0.99) AS p99
FROM stored_method_metrics UNPIVOT (value FOR metric IN (cc, loc, parameters, fanin, fanout))
GROUP BY ALL
