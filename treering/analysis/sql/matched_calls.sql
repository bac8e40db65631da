WITH methods AS (FROM {{ analysis/load_parser_facts }} WHERE method_pos > 0),
sites AS (
    SELECT repo, commit_hash, file_path, class_pos, method_pos, language,
           class_name AS caller_class, method_name AS caller_method, unnest(direct_calls) AS call_text
    FROM methods
), targets AS (
    SELECT repo, commit_hash, method_name AS call_text, 1 AS priority, class_name, method_name FROM methods
    UNION ALL
    SELECT repo, commit_hash, method_simple_name, 2, class_name, method_name FROM methods
    UNION ALL
    SELECT repo, commit_hash, method_simple_name, 3, class_name, method_name FROM methods
    QUALIFY count(*) OVER (PARTITION BY repo, commit_hash, method_simple_name) = 1
)
SELECT s.*, ['full_name', 'own_class', 'unique_name'][priority] AS rule,
       t.class_name AS target_class, t.method_name AS target_method
FROM sites AS s
LEFT JOIN targets AS t ON s.repo = t.repo AND s.commit_hash = t.commit_hash AND s.call_text = t.call_text
    AND (priority <> 2 OR t.class_name = s.caller_class)
QUALIFY row_number() OVER (
    PARTITION BY s.repo, s.commit_hash, file_path, class_pos, method_pos, s.call_text
    ORDER BY priority, t.class_name, t.method_name) = 1
