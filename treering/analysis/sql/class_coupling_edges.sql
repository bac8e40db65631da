WITH facts AS {{ analysis/load_parser_facts }},
called AS (
    SELECT repo, commit_hash, caller_class AS source_class, target_class,
           count(DISTINCT (caller_method, target_method)) AS method_pairs
    FROM {{ analysis/resolve_parser_calls }} GROUP BY ALL
), mentioned AS (
    SELECT repo, commit_hash, class_name AS source_class, target_class, count(DISTINCT method_name) AS methods
    FROM (SELECT *, unnest(class_refs) AS target_class FROM facts) GROUP BY ALL
)
SELECT repo, commit_hash, source_class, target_class,
       coalesce(method_pairs, 0) AS method_pairs, coalesce(methods, 0) AS referencing_methods,
       known IS NOT NULL AS target_known
FROM (FROM called FULL JOIN mentioned USING (repo, commit_hash, source_class, target_class))
LEFT JOIN (SELECT DISTINCT repo, commit_hash, class_name AS target_class, true AS known FROM facts)
    USING (repo, commit_hash, target_class)
WHERE source_class <> target_class
