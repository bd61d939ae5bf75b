-- Referring rows and orphans (no matching id, NULL included) of every reference between stored tables.
SELECT 'releases.project_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE project_id IS NULL OR project_id NOT IN (SELECT id FROM projects WHERE id IS NOT NULL)) AS orphans
FROM releases
UNION ALL
SELECT 'releases_stories.release_id', count(*),
       count(*) FILTER (WHERE release_id IS NULL OR release_id NOT IN (SELECT id FROM releases WHERE id IS NOT NULL))
FROM releases_stories
UNION ALL
SELECT 'releases_stories.story_id', count(*),
       count(*) FILTER (WHERE story_id IS NULL OR story_id NOT IN (SELECT id FROM stories WHERE id IS NOT NULL))
FROM releases_stories
UNION ALL
SELECT 'stories_pull_requests.story_id', count(*),
       count(*) FILTER (WHERE story_id IS NULL OR story_id NOT IN (SELECT id FROM stories WHERE id IS NOT NULL))
FROM stories_pull_requests
UNION ALL
SELECT 'stories_pull_requests.pr_id', count(*),
       count(*) FILTER (WHERE pr_id IS NULL OR pr_id NOT IN (SELECT id FROM pull_requests WHERE id IS NOT NULL))
FROM stories_pull_requests
UNION ALL
SELECT 'stories_without_pull_requests.story_id', count(*),
       count(*) FILTER (WHERE story_id IS NULL OR story_id NOT IN (SELECT id FROM stories WHERE id IS NOT NULL))
FROM stories_without_pull_requests
UNION ALL
SELECT 'releases_without_stories.release_id', count(*),
       count(*) FILTER (WHERE release_id IS NULL OR release_id NOT IN (SELECT id FROM releases WHERE id IS NOT NULL))
FROM releases_without_stories
UNION ALL
SELECT 'pull_requests_fetch_failures.pr_id', count(*),
       count(*) FILTER (WHERE pr_id IS NULL OR pr_id NOT IN (SELECT id FROM pull_requests WHERE id IS NOT NULL))
FROM pull_requests_fetch_failures
