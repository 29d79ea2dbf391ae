-- Program activities without test names or placeholder sites.
SELECT program_id, name, site_name FROM program_activities
WHERE NOT coalesce(lower(name) LIKE '%test%', false) AND site_name IS DISTINCT FROM 'abc placeholder'
