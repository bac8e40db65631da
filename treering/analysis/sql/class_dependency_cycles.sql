WITH paths AS {{ analysis/class_distances }},
mutual AS (
    SELECT a.repo, a.commit_hash, a.source_class AS class_name, min(a.target_class) AS cycle_id,
           count(*) AS cycle_size, count(*) FILTER (a.distance = 1) AS own_edges
    FROM paths AS a
    JOIN paths AS b ON a.repo = b.repo AND a.commit_hash = b.commit_hash
        AND a.source_class = b.target_class AND a.target_class = b.source_class
    GROUP BY ALL
)
SELECT * EXCLUDE (own_edges), (sum(own_edges) OVER (PARTITION BY repo, commit_hash, cycle_id))::BIGINT AS cycle_edges
FROM mutual
