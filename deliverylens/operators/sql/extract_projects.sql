-- Software projects of the captured project list.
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
)
SELECT * FROM software_projects
