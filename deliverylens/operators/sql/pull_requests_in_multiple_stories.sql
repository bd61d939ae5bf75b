-- Pull requests reached by recent releases through two or more distinct story keys.
WITH win AS (
  SELECT (SELECT max(timezone('UTC', created_at)) FROM (
      SELECT created_at FROM projects UNION ALL SELECT created_at FROM releases
      UNION ALL SELECT created_at FROM stories UNION ALL SELECT created_at FROM pull_requests)) AS as_of
), paths AS (
  SELECT r.id AS release_id, r.release_internal_id, r.release_title, r.release_date, r.project_id,
         s.id AS story_id, s.story_key, s.story_title, s.story_type,
         pr.id AS pr_id, pr.pr_title, pr.pr_owner, pr.pr_repository, pr.pr_number, pr.pr_open, pr.pr_close,
         pr.commit_count, pr.changed_files_count, pr.earliest_commit_date,
         'https://github.com/' || pr.pr_owner || '/' || pr.pr_repository || '/pull/' || pr.pr_number AS pr_url
  FROM releases r
  JOIN releases_stories rs ON rs.release_id = r.id
  JOIN stories s ON s.id = rs.story_id
  JOIN stories_pull_requests sp ON sp.story_id = s.id
  JOIN pull_requests pr ON pr.id = sp.pr_id
  CROSS JOIN win
  WHERE CAST(r.release_date AS TIMESTAMP) >= win.as_of - INTERVAL 60 DAY
)
SELECT pr_owner, pr_repository, pr_number, pr_title, pr_open, pr_url,
       count(DISTINCT story_key) AS story_count
FROM paths
GROUP BY pr_id, pr_owner, pr_repository, pr_number, pr_title, pr_open, pr_url
HAVING count(DISTINCT story_key) >= 2
