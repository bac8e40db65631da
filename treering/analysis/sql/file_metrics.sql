WITH plain AS (
    SELECT repo, blob_id, regexp_replace(
        regexp_replace(text, '\r\n|[\r\v\f\x1c-\x1e\x{85}\x{2028}\x{2029}]', chr(10), 'g'), '[\t\x1f\p{Zs}]', ' ', 'g'
    ) AS text
    FROM {{ analysis/blob_texts }}
), measured AS (
    SELECT repo, blob_id,
           len(string_split(text, chr(10))) - (text = '' OR ends_with(text, chr(10)))::INT AS loc,
           len([line FOR line IN string_split(text, chr(10)) IF trim(line, ' ') <> '']) AS lloc,
           len([word FOR word IN regexp_extract_all(text, '[\pL\pN_]+')
                IF word IN ('if', 'for', 'while', 'case', 'catch', 'switch')])
               + len(regexp_extract_all(text, '&&|\|\|')) AS branches,
           len(regexp_extract_all(text, '[\pL\pN_]+[ \n]*\(')) AS calls
    FROM plain
)
SELECT repo, commit_hash, file_path, language,
       coalesce(loc, 0)::INT AS loc,
       coalesce(lloc, 0)::INT AS lloc,
       (CASE WHEN lloc > 0 THEN branches + 1 ELSE 0 END)::INT AS complexity_signal,
       coalesce(calls, 0)::INT AS fanout_signal
FROM {{ analysis/tracked_files }} LEFT JOIN measured USING (repo, blob_id)
