-- Pull requests named by the chosen lookup of each story, in document order with repeats.
WITH latest AS (
    SELECT endpoint, request_key, seq, status, body, captured_at
    FROM (SELECT DISTINCT * FROM api_responses)
    QUALIFY row_number() OVER (PARTITION BY endpoint, request_key, seq ORDER BY captured_at DESC) = 1
),
lookups AS (
    SELECT request_key, seq, body,
           status = 200 AND CASE WHEN coalesce(json_valid(body), false)
                                 THEN coalesce(json_type(body, '$.detail') = 'ARRAY'
                                               AND json_array_length(body, '$.detail') > 0, false)
                                 ELSE false END AS usable
    FROM latest
    WHERE endpoint = 'dev_status'
),
chosen AS (
    SELECT request_key AS story_internal_id,
           min(seq) FILTER (WHERE usable) AS chosen_seq,
           arg_min(body, seq) FILTER (WHERE usable) AS body
    FROM lookups
    GROUP BY request_key
),
urls AS (
    SELECT story_internal_id,
           CASE WHEN body IS NULL THEN []
                ELSE flatten(list_transform(
                         coalesce(from_json(body, '{"detail":[{"pullRequests":[{"url":"VARCHAR"}]}]}').detail, []),
                         lambda d: coalesce(d.pullRequests, [])))
           END AS links
    FROM chosen
),
paths AS (
    SELECT story_internal_id,
           list_transform(links, lambda u:
               CASE WHEN u.url IS NULL OR contains(u.url, ' ') THEN NULL
                    WHEN regexp_matches(u.url, '^[A-Za-z][A-Za-z0-9+.-]*:')
                        THEN regexp_extract(u.url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1)
                    ELSE regexp_extract(u.url, '^([^?#]*)', 1) END) AS paths
    FROM urls
),
segments AS (
    SELECT story_internal_id,
           list_transform(paths, lambda p: list_filter(string_split(coalesce(p, ''), '/'), lambda s: s <> '')) AS segs
    FROM paths
)
SELECT story_internal_id,
       list_transform(
           list_filter(segs, lambda s: len(s) >= 4 AND s[3] = 'pull' AND regexp_full_match(s[4], '[0-9]+')),
           lambda s: {'pr_owner': s[1], 'pr_repository': s[2], 'pr_number': s[4]}) AS pull_requests
FROM segments
