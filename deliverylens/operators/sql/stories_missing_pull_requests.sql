-- Stories of recent releases of existing projects with no link, or a link to a missing pull request.
WITH win AS (
  SELECT (SELECT max(timezone('UTC', created_at)) FROM (
      SELECT created_at FROM projects UNION ALL SELECT created_at FROM releases
      UNION ALL SELECT created_at FROM stories UNION ALL SELECT created_at FROM pull_requests)) AS as_of
), missing AS (
  SELECT s.id AS story_id FROM stories s
  WHERE NOT EXISTS (SELECT 1 FROM stories_pull_requests sp WHERE sp.story_id = s.id)
  UNION
  SELECT sp.story_id FROM stories_pull_requests sp
  WHERE NOT EXISTS (SELECT 1 FROM pull_requests pr WHERE pr.id = sp.pr_id)
)
SELECT DISTINCT s.id AS story_id, p.project_key, p.project_title, s.story_key, s.story_type, s.story_title
FROM releases r
JOIN projects p ON p.id = r.project_id
JOIN releases_stories rs ON rs.release_id = r.id
JOIN stories s ON s.id = rs.story_id
CROSS JOIN win
WHERE CAST(r.release_date AS TIMESTAMP) >= win.as_of - INTERVAL 60 DAY
  AND s.id IN (SELECT story_id FROM missing)
