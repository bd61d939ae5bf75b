-- Recent (release, story) links of existing projects whose story was created (UTC date) after the release day.
WITH win AS (
  SELECT (SELECT max(timezone('UTC', created_at)) FROM (
      SELECT created_at FROM projects UNION ALL SELECT created_at FROM releases
      UNION ALL SELECT created_at FROM stories UNION ALL SELECT created_at FROM pull_requests)) AS as_of
),
links AS (
  SELECT p.project_key, r.release_internal_id, r.release_title, r.release_date, s.story_key, s.story_title,
         CAST(timezone('UTC', TRY_CAST(s.story_created AS TIMESTAMPTZ)) AS DATE) AS created_day
  FROM releases r
  JOIN projects p ON p.id = r.project_id
  JOIN releases_stories rs ON rs.release_id = r.id
  JOIN stories s ON s.id = rs.story_id
  CROSS JOIN win
  WHERE CAST(r.release_date AS TIMESTAMP) >= win.as_of - INTERVAL 60 DAY
)
SELECT project_key, release_internal_id, release_title, release_date, story_key, story_title,
       created_day AS story_created,
       CAST(created_day - release_date AS BIGINT) AS days_after_release,
       'Story created after release date' AS reason
FROM links
WHERE created_day > release_date
