-- Detail columns of every pull request answered with status 200, with its commit summary.
WITH latest AS (
    SELECT endpoint, request_key, seq, status, body, captured_at
    FROM (SELECT DISTINCT * FROM api_responses)
    QUALIFY row_number() OVER (PARTITION BY endpoint, request_key, seq ORDER BY captured_at DESC) = 1
),
commit_pages AS (
    SELECT request_key, seq, body,
           status = 200 AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'ARRAY' ELSE false END AS ok
    FROM latest
    WHERE endpoint = 'commits'
),
first_failed AS (
    SELECT request_key, min(seq) FILTER (WHERE NOT ok) AS first_failed FROM commit_pages GROUP BY request_key
),
used_pages AS (
    SELECT c.* FROM commit_pages c JOIN first_failed f USING (request_key)
    WHERE f.first_failed IS NULL OR c.seq < f.first_failed
),
commit_days AS (
    SELECT request_key,
           TRY_CAST(left(coalesce(nullif(c.commit.author.date, ''), c.commit.committer.date), 10) AS DATE) AS day
    FROM (
        SELECT request_key,
               unnest(from_json(body, '[{"commit":{"author":{"date":"VARCHAR"},"committer":{"date":"VARCHAR"}}}]')) AS c
        FROM used_pages
    )
),
counts AS (
    SELECT request_key, sum(json_array_length(body))::BIGINT AS n FROM used_pages GROUP BY request_key
),
day_spans AS (
    SELECT request_key, min(day) AS earliest_commit_date, max(day) AS latest_commit_date
    FROM commit_days GROUP BY request_key
),
commit_summary AS (
    SELECT k.request_key,
           coalesce(c.n, 0)::BIGINT AS commit_count,
           d.earliest_commit_date,
           d.latest_commit_date
    FROM (SELECT DISTINCT request_key FROM commit_pages) k
    LEFT JOIN counts c USING (request_key)
    LEFT JOIN day_spans d USING (request_key)
),
pulls AS (
    SELECT request_key,
           CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS body
    FROM latest
    WHERE endpoint = 'pull' AND status = 200
)
SELECT split_part(request_key, '/', 1) AS pr_owner,
       split_part(request_key, '/', 2) AS pr_repository,
       split_part(request_key, '/', 3) AS pr_number,
       json_extract_string(body, '$.title') AS pr_title,
       TRY_CAST(left(json_extract_string(body, '$.created_at'), 10) AS DATE) AS pr_open,
       TRY_CAST(left(json_extract_string(body, '$.closed_at'), 10) AS DATE) AS pr_close,
       coalesce(s.commit_count, 0)::BIGINT AS commit_count,
       TRY_CAST(json_extract(body, '$.changed_files') AS BIGINT) AS changed_files_count,
       s.earliest_commit_date,
       s.latest_commit_date
FROM pulls
LEFT JOIN commit_summary s USING (request_key)
