-- Counts and date spans of releases, stories (UTC dates) and pull requests.
SELECT CAST(1 AS INTEGER) AS id, 'releases' AS type, count(*) AS count,
       min(release_date) AS earliest_date, max(release_date) AS latest_date
FROM releases
UNION ALL
SELECT 2, 'stories', count(*),
       min(CAST(timezone('UTC', TRY_CAST(story_created AS TIMESTAMPTZ)) AS DATE)),
       max(CAST(timezone('UTC', TRY_CAST(story_resolved AS TIMESTAMPTZ)) AS DATE))
FROM stories
UNION ALL
SELECT 3, 'pull requests', count(*), min(pr_open), max(pr_close) FROM pull_requests
