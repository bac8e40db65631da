SELECT repo, commit_hash, file_path, class_pos, method_pos, class_name, method_name, language,
       cc, loc, lloc, parameters, coalesce(callers, 0)::INT AS fanin, fanout
FROM {{ analysis/load_parser_facts }}
LEFT JOIN (
    SELECT repo, commit_hash, target_method AS method_name, count(DISTINCT caller_method) AS callers
    FROM {{ analysis/resolve_parser_calls }} GROUP BY ALL
) USING (repo, commit_hash, method_name)
WHERE method_pos > 0
