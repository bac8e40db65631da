-- The length of the shortest path between each two connected classes. A class on a cycle also reaches itself.
WITH RECURSIVE edges AS (FROM {{ analysis/class_coupling_edges }} WHERE target_known),
paths (repo, commit_hash, source_class, target_class, distance)
USING KEY (repo, commit_hash, source_class, target_class) AS (
    SELECT repo, commit_hash, source_class, target_class, 1 FROM edges
    UNION ALL
    SELECT DISTINCT longer.*
    FROM (
        SELECT p.repo, p.commit_hash, p.source_class, e.target_class, distance + 1
        FROM paths AS p
        JOIN edges AS e ON p.repo = e.repo AND p.commit_hash = e.commit_hash AND p.target_class = e.source_class
    ) AS longer
    ANTI JOIN recurring.paths USING (repo, commit_hash, source_class, target_class)
)
FROM paths
