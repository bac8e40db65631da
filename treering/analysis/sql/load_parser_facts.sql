WITH payloads AS (
    SELECT repo, commit_hash, file_path, from_json(
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\[') THEN payload END,
        '[{"class_name": "VARCHAR", "language": "VARCHAR", "methods": [{
            "class_name": "VARCHAR", "method_name": "VARCHAR", "method_simple_name": "VARCHAR", "language": "VARCHAR",
            "cc": "INT", "loc": "INT", "lloc": "INT", "parameters": "INT", "fanout": "INT",
            "instance_vars": ["VARCHAR"], "direct_calls": ["VARCHAR"], "class_refs": ["VARCHAR"]}]}]') AS classes
    FROM (SELECT DISTINCT * FROM parser_outputs)
), classes AS (
    SELECT repo, commit_hash, file_path, generate_subscripts(classes, 1) AS class_pos, unnest(classes) AS c
    FROM payloads
), methods AS (
    SELECT * EXCLUDE (c), c.class_name, c.language, c.methods IS NOT NULL AS has_array,
           generate_subscripts(c.methods, 1) AS method_pos, unnest(c.methods) AS m
    FROM classes
    UNION ALL
    SELECT * EXCLUDE (c), c.class_name, c.language, c.methods IS NOT NULL, 0, NULL
    FROM classes WHERE coalesce(len(c.methods), 0) = 0
)
SELECT repo, commit_hash, file_path, class_pos::INT AS class_pos, method_pos::INT AS method_pos, class_name, language,
       m.method_name, m.method_simple_name, m.cc, m.loc, m.lloc, m.parameters, m.fanout,
       list_sort(list_distinct(m.instance_vars)) AS instance_vars,
       list_sort(list_distinct(m.direct_calls)) AS direct_calls,
       list_sort(list_distinct(m.class_refs)) AS class_refs
FROM methods
QUALIFY bool_and(has_array AND class_name || language IS NOT NULL AND (method_pos = 0 OR
    length(m.class_name || m.method_name || m.method_simple_name || m.language) + m.cc + m.loc + m.lloc + m.parameters
        + m.fanout + len(m.instance_vars) + len(m.direct_calls) + len(m.class_refs) IS NOT NULL
)) OVER (PARTITION BY repo, commit_hash, file_path)
