-- Stories with no pull request link and no no-link marker (a link to a missing pull request still counts).
SELECT DISTINCT s.story_key, s.story_internal_id
FROM stories s
WHERE NOT EXISTS (SELECT 1 FROM stories_pull_requests l WHERE l.story_id = s.id)
  AND NOT EXISTS (SELECT 1 FROM stories_without_pull_requests m WHERE m.story_id = s.id)
