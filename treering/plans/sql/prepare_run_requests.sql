WITH times AS (
    SELECT text, try_cast(
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN text || 'T00:00:00Z'
             WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?') THEN text || 'Z'
             WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)') THEN text
        END AS TIMESTAMPTZ) AS instant
    FROM (SELECT since_time AS text FROM run_requests UNION SELECT until_time FROM run_requests)
), checked AS (
    SELECT r.*, since.instant AS since_at, until.instant AS until_at,
           coalesce(execution_started_at, strftime(make_timestamp(epoch_us(submitted_at)), '%Y-%m-%dT%H:%M:%S.%fZ'))
               AS started,
           CASE WHEN project || environment || region || database_name || bucket || repo_url || branch || max_commits
                     IS NULL THEN 'missing_field'
                WHEN (since_time IS NULL) <> (since_at IS NULL) OR (until_time IS NULL) <> (until_at IS NULL)
                     THEN 'bad_time' END AS flaw
    FROM run_requests AS r
    LEFT JOIN times AS since ON since.text = since_time
    LEFT JOIN times AS until ON until.text = until_time
)
SELECT request_id,
       coalesce(flaw, CASE WHEN EXISTS (
           FROM checked AS retry
           WHERE retry.flaw IS NULL AND retry.execution_id = checked.execution_id
             AND retry.request_id > checked.request_id
       ) THEN 'superseded' ELSE 'accepted' END) AS status,
       regexp_replace(regexp_replace(
           string_split(regexp_extract(repo_url, '^(?:[^/:?#]*:)?(?://[^/?#]*)?([^?#]*)', 1), '/')[-1],
           '\.git$', ''), '^$', 'repository') AS repo,
       since_at, until_at, started AS execution_started_at, coalesce(execution_mode, 'local') AS execution_mode,
       coalesce(write_json, true) AS write_json, coalesce(write_csv, true) AS write_csv,
       coalesce(write_parquet, true) AS write_parquet,
       coalesce(execution_id, printf('run-%s-%08x', regexp_replace(started, '[:.-]', '', 'g'), request_id % 4294967291))
           AS execution_id
FROM checked
