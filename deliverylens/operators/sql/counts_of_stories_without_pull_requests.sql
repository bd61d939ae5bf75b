-- Per project and story type: recently resolved (written date) stories and the share without pull requests.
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
),
counted AS (
  SELECT DISTINCT p.id AS project_id, p.project_key, p.project_title, s.story_type, s.id AS story_id,
         s.id IN (SELECT story_id FROM missing) AS without_pr
  FROM releases r
  JOIN projects p ON p.id = r.project_id
  JOIN releases_stories rs ON rs.release_id = r.id
  JOIN stories s ON s.id = rs.story_id
  CROSS JOIN win
  WHERE TRY_CAST(left(s.story_resolved, 10) AS DATE) >= CAST(win.as_of AS DATE) - 60
)
SELECT project_key, project_title, story_type,
       count(*) FILTER (WHERE without_pr) AS stories_without_prs,
       count(*) AS total_stories,
       CAST(round(100.0 * count(*) FILTER (WHERE without_pr) / count(*)) AS BIGINT) AS percentage_stories_without_prs
FROM counted
GROUP BY project_id, project_key, project_title, story_type
