-- Released versions of captured software projects, dated up to the UTC day of the latest capture.
WITH latest AS (
    SELECT endpoint, request_key, seq, status, body, captured_at
    FROM (SELECT DISTINCT * FROM api_responses)
    QUALIFY row_number() OVER (PARTITION BY endpoint, request_key, seq ORDER BY captured_at DESC) = 1
),
software_projects AS (
    SELECT DISTINCT p.id AS project_internal_id, p.key AS project_key,
           p.name AS project_title, p.projectTypeKey AS project_type
    FROM (
        SELECT unnest(from_json(body, '[{"id":"VARCHAR","key":"VARCHAR","name":"VARCHAR","projectTypeKey":"VARCHAR"}]')) AS p
        FROM latest
        WHERE endpoint = 'projects' AND status < 400
          AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
    )
    WHERE p.projectTypeKey = 'software'
),
capture_day AS (SELECT CAST(max(captured_at) AS DATE) AS today FROM latest),
versions AS (
    SELECT request_key,
           unnest(from_json(body, '[{"id":"VARCHAR","name":"VARCHAR","description":"VARCHAR","releaseDate":"VARCHAR","released":"BOOLEAN"}]')) AS v
    FROM latest
    WHERE endpoint = 'versions' AND status = 200
      AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
      AND request_key IN (SELECT project_key FROM software_projects)
)
SELECT DISTINCT v.id AS release_internal_id, v.name AS release_title, v.description AS release_description,
       TRY_CAST(left(v.releaseDate, 10) AS DATE) AS release_date, request_key AS project_key
FROM versions
WHERE coalesce(v.released, false)
  AND v.releaseDate IS NOT NULL AND v.releaseDate <> ''
  AND TRY_CAST(left(v.releaseDate, 10) AS DATE) <= (SELECT today FROM capture_day)
