-- The month that best parts each project's lead times, over the whole history: every split is tried on all rows.
WITH pairs AS (
  SELECT DISTINCT r.id AS release_id, sp.pr_id
  FROM releases r
  JOIN releases_stories rs ON rs.release_id = r.id
  JOIN stories s ON s.id = rs.story_id
  JOIN stories_pull_requests sp ON sp.story_id = s.id
), eligible AS (
  SELECT p.project_key, date_trunc('month', r.release_date)::DATE AS month,
         CAST(r.release_date - pr.earliest_commit_date AS DOUBLE) AS lead_time
  FROM pairs
  JOIN releases r ON r.id = pairs.release_id
  JOIN projects p ON p.id = r.project_id
  JOIN pull_requests pr ON pr.id = pairs.pr_id
  WHERE r.release_date > pr.earliest_commit_date
), candidates AS (
  SELECT DISTINCT project_key, month AS change_month FROM eligible
  WHERE (project_key, month) NOT IN (SELECT (project_key, min(month)) FROM eligible GROUP BY project_key)
), splits AS (
  SELECT project_key, change_month,
         count(*) FILTER (WHERE month < change_month) AS count_before,
         count(*) FILTER (WHERE month >= change_month) AS count_after,
         avg(lead_time) FILTER (WHERE month < change_month) AS mean_before,
         avg(lead_time) FILTER (WHERE month >= change_month) AS mean_after,
         var_pop(lead_time) FILTER (WHERE month < change_month) * count_before
           + var_pop(lead_time) FILTER (WHERE month >= change_month) * count_after AS split_sum,
         var_pop(lead_time) * count(*) AS unsplit_sum
  FROM candidates JOIN eligible USING (project_key) GROUP BY project_key, change_month
), tied AS (
  SELECT * FROM splits
  QUALIFY split_sum <= min(split_sum) OVER (PARTITION BY project_key) + 1e-9 * unsplit_sum
)
SELECT project_key, change_month, count_before, count_after, mean_before, mean_after,
       CASE WHEN unsplit_sum > 0 THEN 1 - split_sum / unsplit_sum ELSE 0 END AS explained_share
FROM tied QUALIFY row_number() OVER (PARTITION BY project_key ORDER BY change_month) = 1
