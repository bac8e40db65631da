SELECT repo, commit_hash, count(*) AS total_files, sum(loc)::BIGINT AS total_loc, sum(lloc)::BIGINT AS total_lloc,
       sum(complexity_signal)::BIGINT AS total_complexity
FROM {{ analysis/file_metrics }} GROUP BY ALL
