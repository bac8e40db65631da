SELECT repo, commit_hash, class_name, count(*) AS executions,
       max(wmc)::BIGINT - min(wmc) AS wmc_spread, max(fanin)::BIGINT - min(fanin) AS fanin_spread,
       max(cbo)::BIGINT - min(cbo) AS cbo_spread, max(rfc)::BIGINT - min(rfc) AS rfc_spread
FROM (
    SELECT repo, commit_hash, class_name, execution_id,
           max(wmc) AS wmc, max(fanin) AS fanin, max(cbo) AS cbo, max(rfc) AS rfc
    FROM stored_class_metrics GROUP BY ALL
)
GROUP BY repo, commit_hash, class_name
HAVING count(DISTINCT (wmc, fanin, cbo, rfc)) > 1
