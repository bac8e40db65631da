SELECT language, call_text,
       (sum(count(*)) OVER (PARTITION BY language))::BIGINT AS unresolved_total, count(*) AS estimated_count
FROM {{ analysis/matched_calls }}
WHERE rule IS NULL
GROUP BY language, call_text
QUALIFY estimated_count * 100 >= unresolved_total
