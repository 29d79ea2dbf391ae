-- Per partnership name, distinct collaborators in first-seen order, joined by ', '.
WITH p AS (SELECT * FROM partnerships WHERE fiscal_year = 2024 AND partnership_name IS NOT NULL),
e AS (SELECT partnership_name, partnership_id, generate_subscripts(collaborators, 1) AS pos, unnest(collaborators) AS c FROM p),
f AS (SELECT partnership_name, c, min((partnership_id, pos)) AS first_pos FROM e WHERE c IS NOT NULL GROUP BY ALL),
l AS (SELECT partnership_name, string_agg(c, ', ' ORDER BY first_pos) AS collaborators FROM f GROUP BY ALL)
SELECT n.partnership_name, coalesce(l.collaborators, '') AS collaborators
FROM (SELECT DISTINCT partnership_name FROM p) n LEFT JOIN l USING (partnership_name)
