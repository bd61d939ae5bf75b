-- Stub pull requests (no title yet) without a fetch-failure marker.
SELECT p.id, p.pr_owner, p.pr_repository, p.pr_number
FROM pull_requests p
WHERE p.pr_title IS NULL
  AND NOT EXISTS (SELECT 1 FROM pull_requests_fetch_failures f WHERE f.pr_id = p.id)
