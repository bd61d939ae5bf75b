-- Recent (release, story) links whose story was resolved (UTC date) more than 3 days after release.
WITH win AS (
  SELECT (SELECT max(timezone('UTC', created_at)) FROM (
      SELECT created_at FROM projects UNION ALL SELECT created_at FROM releases
      UNION ALL SELECT created_at FROM stories UNION ALL SELECT created_at FROM pull_requests)) AS as_of
),
links AS (
  SELECT s.story_key, s.story_title, r.release_title, r.release_date,
         CAST(timezone('UTC', TRY_CAST(s.story_resolved AS TIMESTAMPTZ)) AS DATE) AS resolved_day
  FROM releases r
  JOIN releases_stories rs ON rs.release_id = r.id
  JOIN stories s ON s.id = rs.story_id
  CROSS JOIN win
  WHERE CAST(r.release_date AS TIMESTAMP) >= win.as_of - INTERVAL 60 DAY
)
SELECT story_key, story_title, release_title,
       CAST(resolved_day - release_date + 1 AS BIGINT) AS days_open,
       release_date, resolved_day AS story_resolved
FROM links
WHERE resolved_day - release_date > 3
