-- A commit gets its generation once all its known parents have one, which never happens on or behind a cycle.
WITH RECURSIVE links AS (
    SELECT DISTINCT repo, commit_hash, parent, (repo, parent) IN (SELECT (repo, commit_hash) FROM git_commits) AS known
    FROM (SELECT repo, commit_hash, unnest(list_append(parents, NULL)) AS parent FROM git_commits)
), commits AS (
    SELECT repo, commit_hash, count(parent) FILTER (known)::INT AS known_parents,
           count(parent) FILTER (NOT known)::INT AS missing_parents
    FROM links GROUP BY ALL
), numbered (repo, commit_hash, generation) USING KEY (repo, commit_hash) AS (
    SELECT repo, commit_hash, 1 FROM commits WHERE known_parents = 0
    UNION ALL
    SELECT l.repo, l.commit_hash, max(p.generation) + 1
    FROM (FROM links JOIN commits USING (repo, commit_hash) ANTI JOIN recurring.numbered USING (repo, commit_hash)) AS l
    JOIN recurring.numbered AS p ON p.repo = l.repo AND p.commit_hash = l.parent
    GROUP BY l.repo, l.commit_hash, known_parents
    HAVING count(*) = known_parents
)
FROM commits LEFT JOIN numbered USING (repo, commit_hash)
