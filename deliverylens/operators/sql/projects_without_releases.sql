-- Projects with no release on or after the UTC date of the last load minus 60 days.
WITH win AS (
  SELECT (SELECT max(timezone('UTC', created_at)) FROM (
      SELECT created_at FROM projects UNION ALL SELECT created_at FROM releases
      UNION ALL SELECT created_at FROM stories UNION ALL SELECT created_at FROM pull_requests)) AS as_of
)
SELECT p.project_key, p.project_title, p.project_type
FROM projects p
WHERE NOT EXISTS (
  SELECT 1 FROM releases r, win WHERE r.project_id = p.id AND r.release_date >= CAST(win.as_of AS DATE) - 60
)
ORDER BY p.project_key
