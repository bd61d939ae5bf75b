-- Stories with more than one distinct recent release day, listed with all their releases.
WITH win AS (
  SELECT (SELECT max(timezone('UTC', created_at)) FROM (
      SELECT created_at FROM projects UNION ALL SELECT created_at FROM releases
      UNION ALL SELECT created_at FROM stories UNION ALL SELECT created_at FROM pull_requests)) AS as_of
),
shared AS (
  SELECT rs.story_id
  FROM releases_stories rs JOIN releases r ON r.id = rs.release_id CROSS JOIN win
  WHERE r.release_date >= CAST(win.as_of AS DATE) - 60
  GROUP BY rs.story_id
  HAVING count(DISTINCT r.release_date) > 1
)
SELECT s.story_key, s.story_title, r.release_internal_id, r.release_title, r.release_date
FROM releases_stories rs
JOIN releases r ON r.id = rs.release_id
JOIN stories s ON s.id = rs.story_id
WHERE rs.story_id IN (SELECT story_id FROM shared)
