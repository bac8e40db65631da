SELECT DISTINCT repo, commit_hash, file_path, blob_id, coalesce(language, 'other') AS language
FROM tree_entries
LEFT JOIN (VALUES
    ('.py', 'python'), ('.java', 'java'), ('.js', 'javascript'), ('.jsx', 'javascript'), ('.ts', 'typescript'),
    ('.tsx', 'typescript'), ('.html', 'html'), ('.htm', 'html'), ('.css', 'css'), ('.scss', 'scss'),
    ('.sass', 'sass'), ('.json', 'json'), ('.yml', 'yaml'), ('.yaml', 'yaml'), ('.sh', 'shell'), ('.go', 'go'),
    ('.rb', 'ruby'), ('.php', 'php'), ('.cs', 'csharp'), ('.cpp', 'cpp'), ('.hpp', 'cpp'), ('.c', 'c'), ('.h', 'c'),
    ('.rs', 'rust'), ('.kt', 'kotlin'), ('.swift', 'swift')
) AS languages (suffix, language) ON regexp_extract(file_path, '\.[^.]*$') = suffix
WHERE NOT list_contains(string_split(file_path, '/'), '.git')
