-- Releases dated before the UTC day of the store's last load with no story link and no no-story marker.
WITH last_load AS (
    SELECT CAST(max(created_at) AS DATE) AS today FROM (
        SELECT created_at FROM projects UNION ALL SELECT created_at FROM releases
        UNION ALL SELECT created_at FROM stories UNION ALL SELECT created_at FROM pull_requests
    )
)
SELECT r.id AS release_id, r.release_internal_id
FROM releases r
WHERE r.release_date < (SELECT today FROM last_load)
  AND NOT EXISTS (SELECT 1 FROM releases_stories l WHERE l.release_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM releases_without_stories m WHERE m.release_id = r.id)
