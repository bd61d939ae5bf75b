-- Count, mean and median lead time per story type over the whole history.
WITH reached AS (
  SELECT DISTINCT r.id AS release_id, pr.id AS pr_id, s.story_type,
         CAST(r.release_date - pr.earliest_commit_date AS DOUBLE) AS lead_time
  FROM releases r
  JOIN projects p ON p.id = r.project_id
  JOIN releases_stories rs ON rs.release_id = r.id
  JOIN stories s ON s.id = rs.story_id
  JOIN stories_pull_requests sp ON sp.story_id = s.id
  JOIN pull_requests pr ON pr.id = sp.pr_id
)
SELECT story_type, count(*) AS pull_request_count, avg(lead_time) AS mean_lead_time,
       CAST(median(lead_time) AS DOUBLE) AS median_lead_time
FROM reached WHERE lead_time > 0 GROUP BY story_type
