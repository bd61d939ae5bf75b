-- Releases per project and calendar month of the whole history, next to that month's lead time.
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
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', start_day), end_day, INTERVAL 1 MONTH)) AS DATE) AS first_day FROM win
), shipped AS (
  SELECT p.project_key, CAST(date_trunc('month', r.release_date) AS DATE) AS first_day, count(*) AS n
  FROM releases r JOIN projects p ON p.id = r.project_id GROUP BY ALL
), figures AS (
  SELECT project_key, CAST(date_trunc('month', release_date) AS DATE) AS first_day, count(*) AS n, median(lead_time) AS mid
  FROM eligible GROUP BY ALL
)
SELECT k.project_key, year(m.first_day) || '-' || month(m.first_day) AS month,
       coalesce(s.n, 0) AS release_count, coalesce(f.n, 0) AS pull_request_count,
       CAST(round_even(coalesce(f.mid, 0), 0) AS BIGINT) AS median_lead_time
FROM (SELECT DISTINCT project_key FROM projects) k CROSS JOIN months m
LEFT JOIN shipped s ON s.project_key = k.project_key AND s.first_day = m.first_day
LEFT JOIN figures f ON f.project_key = k.project_key AND f.first_day = m.first_day
