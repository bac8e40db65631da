SELECT repo, commit_hash, target_class AS class_name, count(*) FILTER (distance = 1) AS direct_dependents,
       count(distance) AS all_dependents, coalesce(max(distance), 0) AS max_distance
FROM (SELECT DISTINCT repo, commit_hash, class_name AS target_class FROM {{ analysis/load_parser_facts }})
LEFT JOIN (FROM {{ analysis/class_distances }} WHERE source_class <> target_class)
    USING (repo, commit_hash, target_class)
GROUP BY ALL
