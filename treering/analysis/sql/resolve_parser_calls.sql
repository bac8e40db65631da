SELECT DISTINCT repo, commit_hash, caller_class, caller_method, call_text, rule, target_class, target_method
FROM {{ analysis/matched_calls }}
WHERE target_method <> caller_method
