-- What a load does with each latest response; the first rule that applies wins.
WITH latest AS (
    SELECT endpoint, request_key, seq, status, body, captured_at
    FROM (SELECT DISTINCT * FROM api_responses)
    QUALIFY row_number() OVER (PARTITION BY endpoint, request_key, seq ORDER BY captured_at DESC) = 1
)
SELECT endpoint, request_key, seq, status,
       CASE
           WHEN status IN (401, 403, 429) THEN 'abort'
           WHEN endpoint IN ('projects', 'issues') AND status >= 400 THEN 'abort'
           WHEN endpoint = 'pull' AND status = 404 THEN 'not_found'
           WHEN endpoint IN ('versions', 'pull', 'commits') AND status <> 200 THEN 'skip'
           WHEN endpoint = 'dev_status' THEN
               CASE WHEN status = 200
                         AND CASE WHEN coalesce(json_valid(body), false)
                                  THEN coalesce(json_type(body, '$.detail') = 'ARRAY'
                                                AND json_array_length(body, '$.detail') > 0, false)
                                  ELSE false END
                    THEN 'use' ELSE 'empty' END
           WHEN endpoint NOT IN ('projects', 'versions', 'issues', 'dev_status', 'pull', 'commits') THEN 'skip'
           ELSE 'use'
       END AS action
FROM latest
