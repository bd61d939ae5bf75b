-- Releases with no story link at any date, with their project when it exists.
SELECT r.release_internal_id, r.release_title, r.release_date, p.project_key, p.project_title
FROM releases r
LEFT JOIN projects p ON p.id = r.project_id
WHERE NOT EXISTS (SELECT 1 FROM releases_stories rs WHERE rs.release_id = r.id)
