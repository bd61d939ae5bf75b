-- One row per captured issue and the release its page was requested for.
WITH latest AS (
    SELECT endpoint, request_key, seq, status, body, captured_at
    FROM (SELECT DISTINCT * FROM api_responses)
    QUALIFY row_number() OVER (PARTITION BY endpoint, request_key, seq ORDER BY captured_at DESC) = 1
),
issues AS (
    SELECT request_key,
           unnest(from_json(body, '{"issues":[{"id":"VARCHAR","key":"VARCHAR","fields":{"summary":"VARCHAR","issuetype":{"name":"VARCHAR"},"created":"VARCHAR","resolutiondate":"VARCHAR","fixVersions":[{"id":"VARCHAR"}]}}]}').issues) AS i
    FROM latest
    WHERE endpoint = 'issues' AND status < 400
      AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
)
SELECT DISTINCT
       request_key AS release_internal_id,
       i.id AS story_internal_id,
       i.key AS story_key,
       i.fields.summary AS story_title,
       i.fields.issuetype.name AS story_type,
       coalesce(try_strptime(trim(i.fields.created), '%Y-%m-%dT%H:%M:%S.%g%z'),
                try_strptime(trim(i.fields.created), '%Y-%m-%dT%H:%M:%S%z')) AS story_created,
       coalesce(try_strptime(trim(i.fields.resolutiondate), '%Y-%m-%dT%H:%M:%S.%g%z'),
                try_strptime(trim(i.fields.resolutiondate), '%Y-%m-%dT%H:%M:%S%z')) AS story_resolved,
       TRY_CAST(left(i.fields.resolutiondate, 10) AS DATE) AS story_resolved_local
FROM issues
WHERE list_contains(list_transform(coalesce(i.fields.fixVersions, []), lambda v: v.id), request_key)
  AND NOT coalesce(i.fields.issuetype.name IN ('Sub-task', 'Feature', 'Epic'), false)
