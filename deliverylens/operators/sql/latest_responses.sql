-- The latest capture of every requested page; exact copies count once.
WITH latest AS (
    SELECT endpoint, request_key, seq, status, body, captured_at
    FROM (SELECT DISTINCT * FROM api_responses)
    QUALIFY row_number() OVER (PARTITION BY endpoint, request_key, seq ORDER BY captured_at DESC) = 1
)
SELECT * FROM latest
