WITH calls AS (FROM {{ analysis/matched_calls }} WHERE target_method <> caller_method),
own AS (
    SELECT repo, commit_hash, file_path, class_pos, class_name, language,
           coalesce(sum(cc), 0)::INT AS wmc, coalesce(sum(fanout), 0)::INT AS fanout,
           flatten(list(class_refs)) AS mentioned,
           count(DISTINCT method_simple_name) + len(list_distinct(flatten(list(direct_calls)))) AS rfc
    FROM {{ analysis/load_parser_facts }} GROUP BY ALL
)
SELECT repo, commit_hash, file_path, class_pos, class_name, language, wmc, coalesce(callers, 0)::INT AS fanin, fanout,
       (len(list_distinct(list_concat(mentioned, called, [class_name]))) - 1)::INT AS cbo, rfc::INT AS rfc, lcom
FROM own
JOIN {{ analysis/class_cohesion }} USING (repo, commit_hash, file_path, class_pos, class_name)
LEFT JOIN (SELECT repo, commit_hash, file_path, class_pos, list(target_class) AS called FROM calls GROUP BY ALL)
    USING (repo, commit_hash, file_path, class_pos)
LEFT JOIN (
    SELECT repo, commit_hash, target_class AS class_name, count(DISTINCT caller_class) AS callers
    FROM calls GROUP BY ALL
) USING (repo, commit_hash, class_name)
