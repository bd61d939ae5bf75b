-- Every calendar month from each project's first to its last release.
WITH spans AS (
  SELECT p.project_key, min(r.release_date) AS f, max(r.release_date) AS l
  FROM releases r JOIN projects p ON p.id = r.project_id
  GROUP BY p.project_key
),
months AS (
  SELECT project_key,
         CAST(unnest(generate_series(date_trunc('month', f), date_trunc('month', l), INTERVAL 1 MONTH)) AS DATE) AS first_day
  FROM spans
)
SELECT project_key, CAST(year(first_day) AS INTEGER) AS year, CAST(month(first_day) AS INTEGER) AS month,
       first_day, CAST(last_day(first_day) AS DATE) AS last_day
FROM months
