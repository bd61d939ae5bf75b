-- Monthly series of every scope with data, with the scope's rounded median and pair count.
WITH win AS (
  SELECT
    (SELECT max(timezone('UTC', created_at)) FROM (
        SELECT created_at FROM projects UNION ALL SELECT created_at FROM releases
        UNION ALL SELECT created_at FROM stories UNION ALL SELECT created_at FROM pull_requests)) AS as_of,
    (SELECT min(release_date) FROM releases) AS start_day,
    (SELECT max(release_date) FROM releases) AS end_day
), pairs AS (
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
), eligible AS (
  SELECT lt.* FROM lt, win
  WHERE lt.lead_time > 0 AND lt.release_date BETWEEN win.start_day AND win.end_day
), scoped AS (
  SELECT 'project' AS scope_type, project_key AS scope, release_date, lead_time FROM eligible
  UNION ALL
  SELECT 'project_type', CASE WHEN project_type IS NULL OR project_type = '' THEN 'unknown' ELSE project_type END,
         release_date, lead_time FROM eligible
  UNION ALL
  SELECT 'all', 'all', release_date, lead_time FROM eligible
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', start_day), date_trunc('month', end_day), INTERVAL 1 MONTH)) AS DATE) AS first_day
  FROM win
),
totals AS (
  SELECT scope_type, scope, median(lead_time) AS med, count(*) AS n FROM scoped GROUP BY 1, 2
),
monthly AS (
  SELECT scope_type, scope, CAST(date_trunc('month', release_date) AS DATE) AS first_day,
         median(lead_time) AS med, avg(lead_time) AS mean
  FROM scoped GROUP BY 1, 2, 3
)
SELECT t.scope_type, t.scope,
       CAST(year(mo.first_day) AS VARCHAR) || '-' || CAST(month(mo.first_day) AS VARCHAR) AS month,
       CAST(round_even(coalesce(m.med, 0), 0) AS BIGINT) AS median_lead_time,
       CAST(round_even(coalesce(m.mean, 0), 0) AS BIGINT) AS mean_lead_time,
       CAST(round_even(t.med, 0) AS BIGINT) AS scope_median,
       CAST(t.n AS BIGINT) AS scope_pr_count
FROM totals t CROSS JOIN months mo
LEFT JOIN monthly m ON m.scope_type = t.scope_type AND m.scope = t.scope AND m.first_day = mo.first_day
