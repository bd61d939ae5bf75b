-- Per requested release: status-200 issue pages, issues on readable ones, and whether all pages up to the last were read.
WITH latest AS (
    SELECT endpoint, request_key, seq, status, body, captured_at
    FROM (SELECT DISTINCT * FROM api_responses)
    QUALIFY row_number() OVER (PARTITION BY endpoint, request_key, seq ORDER BY captured_at DESC) = 1
),
pages AS (
    SELECT request_key, seq, status,
           CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.issues') = 'ARRAY'
                THEN json_array_length(body, '$.issues') END AS n,
           CASE WHEN coalesce(json_valid(body), false)
                THEN coalesce(TRY_CAST(json_extract(body, '$.isLast') AS BOOLEAN), false) ELSE false END AS is_last
    FROM latest
    WHERE endpoint = 'issues'
)
SELECT request_key AS release_internal_id,
       count(*) FILTER (WHERE status = 200) AS pages,
       coalesce(sum(n) FILTER (WHERE status = 200), 0)::BIGINT AS issues,
       bool_and(status = 200 AND n IS NOT NULL) AND min(seq) = 1 AND max(seq) = count(*)
           AND coalesce(bool_or(status = 200 AND n IS NOT NULL AND (is_last OR n = 0)), false) AS complete
FROM pages
GROUP BY request_key
