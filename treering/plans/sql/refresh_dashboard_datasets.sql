WITH sizes AS (
    SELECT table_name AS dataset, count(*) AS row_count
    FROM {{ reports/stored_rows }} SEMI JOIN {{ reports/latest_execution }} USING (execution_id)
    GROUP BY ALL
), described AS (
    SELECT 'commit_summary' AS dataset, * FROM (DESCRIBE stored_commit_summary)
    UNION ALL SELECT 'class_metrics', * FROM (DESCRIBE stored_class_metrics)
    UNION ALL SELECT 'method_metrics', * FROM (DESCRIBE stored_method_metrics)
    UNION ALL SELECT 'file_metrics', * FROM (DESCRIBE stored_file_metrics)
)
SELECT dataset, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'INTEGER' WHEN 'DOUBLE' THEN 'DECIMAL' ELSE 'STRING' END AS bi_type,
       (SELECT execution_id FROM {{ reports/latest_execution }}) AS execution_id, coalesce(row_count, 0) AS row_count
FROM described LEFT JOIN sizes USING (dataset)
