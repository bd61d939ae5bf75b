-- Per story, the smallest-ranked lookup with a non-empty detail array, or NULL when none.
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
)
SELECT story_internal_id, chosen_seq::INTEGER AS chosen_seq, body FROM chosen
