-- Stored pull requests with their web address, NULL when a part is NULL.
SELECT id, pr_owner, pr_repository, pr_number,
       'https://github.com/' || pr_owner || '/' || pr_repository || '/pull/' || pr_number AS pr_url
FROM pull_requests
