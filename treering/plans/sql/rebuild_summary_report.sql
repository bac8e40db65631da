WITH summaries AS (
    SELECT s.*, c.timestamp
    FROM stored_commit_summary AS s
    LEFT JOIN stored_commits AS c ON (s.repo, s.branch, s.commit_hash) = (c.repo, c.branch, c.commit_hash)
        AND s.execution_id IS NOT DISTINCT FROM c.execution_id
), reports AS (
    SELECT repo, branch, execution_id,
           first(['## Latest Snapshot', format('- Commit: `{}` on `{}`', commit_hash, commit_date),
                  '- Total files: ' || total_files, '- Total classes: ' || total_classes,
                  '- Total methods: ' || total_methods]
                 ORDER BY commit_date DESC, timestamp DESC NULLS LAST, commit_hash DESC)
           || first(['## Complexity Spike', format('- Commit: `{}`', commit_hash), '- Max CC: ' || max_cc,
                     '- Total LOC: ' || total_loc] ORDER BY max_cc DESC, total_loc DESC, commit_hash DESC) AS lines
    FROM summaries GROUP BY ALL
), hotspots AS (
    SELECT repo, branch, execution_id,
           ['## Hotspot Classes'] || list(format('- `{}`: WMC={}, FANIN={}, CBO={}', class_name, wmc, fanin, cbo)
                                          ORDER BY wmc DESC, fanin DESC, cbo DESC, class_name)[1:5] AS lines
    FROM (
        SELECT repo, branch, execution_id, class_name, max(wmc) AS wmc, max(fanin) AS fanin, max(cbo) AS cbo
        FROM stored_class_metrics GROUP BY ALL
    ) GROUP BY ALL
)
SELECT r.repo, r.branch, r.execution_id,
       generate_subscripts(list_concat(r.lines, h.lines), 1)::INT AS line_no,
       unnest(list_concat(r.lines, h.lines)) AS line
FROM reports AS r
LEFT JOIN hotspots AS h ON (r.repo, r.branch) = (h.repo, h.branch)
    AND r.execution_id IS NOT DISTINCT FROM h.execution_id
