-- Items still waiting at each build stage.
SELECT CAST(1 AS INTEGER) AS id, 'releases waiting for stories' AS type, count(*) AS count
FROM releases r
WHERE NOT EXISTS (SELECT 1 FROM releases_stories rs WHERE rs.release_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM releases_without_stories m WHERE m.release_id = r.id)
UNION ALL
SELECT 2, 'stories waiting for pull requests', count(*)
FROM stories s
WHERE NOT EXISTS (SELECT 1 FROM stories_pull_requests sp WHERE sp.story_id = s.id)
  AND NOT EXISTS (SELECT 1 FROM stories_without_pull_requests m WHERE m.story_id = s.id)
UNION ALL
SELECT 3, 'pull requests waiting for full details', count(*)
FROM pull_requests pr
WHERE pr.pr_title IS NULL
  AND NOT EXISTS (SELECT 1 FROM pull_requests_fetch_failures f WHERE f.pr_id = pr.id)
