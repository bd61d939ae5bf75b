-- Responses, distinct requests, duplicate rows and latest capture per endpoint and status.
SELECT endpoint, status,
       count(*) AS responses,
       count(DISTINCT (request_key, seq)) AS distinct_requests,
       count(*) - count(DISTINCT (request_key, seq, captured_at)) AS duplicates,
       max(captured_at) AS latest_capture
FROM api_responses
GROUP BY endpoint, status
