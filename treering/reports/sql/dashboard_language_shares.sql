WITH totals AS (
    SELECT CASE table_name WHEN 'file_metrics' THEN 'file_loc' WHEN 'class_metrics' THEN 'class_wmc'
               ELSE 'method_loc' END AS measure,
           language, sum(coalesce(wmc, loc))::BIGINT AS total
    FROM {{ reports/stored_rows }} SEMI JOIN {{ reports/latest_execution }} USING (execution_id)
    WHERE language IS NOT NULL
    GROUP BY ALL
)
SELECT *, total / nullif(sum(total) OVER (PARTITION BY measure), 0) AS share FROM totals
