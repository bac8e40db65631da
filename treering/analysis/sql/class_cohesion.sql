WITH standing AS (
    FROM {{ analysis/load_parser_facts }}
    QUALIFY method_pos = max(method_pos) OVER (PARTITION BY repo, commit_hash, file_path, class_pos, method_name)
), pairs AS (
    SELECT repo, commit_hash, file_path, class_pos, a.class_name,
           count(*) FILTER (a.method_pos = b.method_pos AND a.method_pos > 0)::INT AS methods,
           count(*) FILTER (a.method_pos < b.method_pos AND a.instance_vars && b.instance_vars) AS sharing_pairs,
           count(*) FILTER (a.method_pos < b.method_pos AND NOT a.instance_vars && b.instance_vars) AS disjoint_pairs
    FROM standing AS a JOIN standing AS b USING (repo, commit_hash, file_path, class_pos)
    GROUP BY ALL
)
SELECT *, greatest((disjoint_pairs - sharing_pairs) / greatest(disjoint_pairs + sharing_pairs, 1), 0) AS lcom FROM pairs
