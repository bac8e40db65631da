WITH placed AS (
    SELECT *, unnest(range(len(string_split(file_path, '/'))))::INT AS depth
    FROM {{ history/branch_heads }} JOIN {{ analysis/file_metrics }} USING (repo, commit_hash)
), named AS (
    SELECT *, array_to_string(string_split(file_path, '/')[1:depth], '/') AS directory,
           sum(loc) OVER (PARTITION BY repo, branch, directory, language) AS language_loc
    FROM placed
)
SELECT repo, branch, directory, depth, count(*) AS files, sum(loc)::BIGINT AS loc, sum(lloc)::BIGINT AS lloc,
       sum(complexity_signal)::BIGINT AS complexity_signal,
       first(language ORDER BY language_loc DESC, language) AS main_language
FROM named GROUP BY ALL
