-- Lead time of every distinct (release, pull request) pair reached through a story.
WITH pairs AS (
  SELECT DISTINCT r.id AS release_id, sp.pr_id
  FROM releases r
  JOIN projects p ON p.id = r.project_id
  JOIN releases_stories rs ON rs.release_id = r.id
  JOIN stories s ON s.id = rs.story_id
  JOIN stories_pull_requests sp ON sp.story_id = s.id
),
lt AS (
  SELECT r.id AS release_id, r.release_date, p.project_key, p.project_type, pr.id AS pr_id,
         pr.pr_title, pr.pr_owner, pr.pr_repository, pr.pr_number, pr.pr_open, pr.pr_close,
         pr.earliest_commit_date,
         CAST(r.release_date - pr.earliest_commit_date AS DOUBLE) AS lead_time
  FROM pairs
  JOIN releases r ON r.id = pairs.release_id
  JOIN projects p ON p.id = r.project_id
  JOIN pull_requests pr ON pr.id = pairs.pr_id
)
SELECT release_id, release_date, project_key, pr_id, pr_title, pr_owner, pr_repository, pr_number,
       earliest_commit_date, lead_time
FROM lt
