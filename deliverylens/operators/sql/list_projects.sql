-- Every stored project.
SELECT id, project_internal_id, project_key, project_title, project_type FROM projects
