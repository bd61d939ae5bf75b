-- Pull requests the code host answered with 404.
WITH latest AS (
    SELECT endpoint, request_key, seq, status, body, captured_at
    FROM (SELECT DISTINCT * FROM api_responses)
    QUALIFY row_number() OVER (PARTITION BY endpoint, request_key, seq ORDER BY captured_at DESC) = 1
)
SELECT split_part(request_key, '/', 1) AS pr_owner,
       split_part(request_key, '/', 2) AS pr_repository,
       split_part(request_key, '/', 3) AS pr_number
FROM latest
WHERE endpoint = 'pull' AND status = 404
