SELECT *, (row_number() OVER (
    PARTITION BY repo, branch, execution_id ORDER BY wmc DESC, fanin DESC, cbo DESC, class_name))::INT AS place
FROM (
    SELECT repo, branch, execution_id, class_name, max(wmc) AS wmc, max(fanin) AS fanin, max(cbo) AS cbo
    FROM stored_class_metrics GROUP BY ALL
)
QUALIFY place <= 5
