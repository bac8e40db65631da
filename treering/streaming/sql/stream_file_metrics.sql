SELECT repo, commit_hash, language, count(*) AS files, sum(loc)::BIGINT AS loc, sum(lloc)::BIGINT AS lloc,
       sum(complexity_signal)::BIGINT AS complexity_signal, sum(fanout_signal)::BIGINT AS fanout_signal
FROM {{ analysis/file_metrics }} GROUP BY ALL
