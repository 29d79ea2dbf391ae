-- Reporting agency of each draft partnership from its source record's unit label.
WITH acts AS (
    SELECT site_id, site_name, 'pa' AS kind, program_id AS source_id, unit AS unit_label FROM program_activities
    WHERE program_areas = 'SNAP-Ed' AND NOT coalesce(lower(name) LIKE '%test%', false)
    UNION ALL
    SELECT c.site_id, c.site_name, 'ia', c.activity_id, i.unit FROM channels c JOIN indirect_activities i USING (activity_id)
    WHERE i.program_area = 'SNAP-Ed' AND NOT coalesce(lower(i.title) LIKE '%test%', false)
), moved AS (
    SELECT CASE WHEN ch.site_id IS NOT NULL THEN ch.site_id ELSE a.site_id END AS site_id,
        CASE WHEN ch.site_id IS NOT NULL THEN ch.site_name ELSE a.site_name END AS site_name,
        a.kind, a.source_id, a.unit_label
    FROM acts a LEFT JOIN sites ch ON ch.is_active = 1 AND ch.parent_site_name = a.site_name
), gap AS (
    SELECT * FROM moved
    WHERE site_id IS NOT NULL AND site_name IS DISTINCT FROM 'abc placeholder'
      AND site_id NOT IN (SELECT site_id FROM partnerships
                          WHERE fiscal_year = 2024 AND program_area = 'SNAP-Ed' AND site_id IS NOT NULL)
), firsts AS (
    SELECT site_id, min(CASE WHEN kind = 'pa' THEN source_id END) AS pa, min(CASE WHEN kind = 'ia' THEN source_id END) AS ia
    FROM gap GROUP BY site_id
), drafts AS (
    SELECT f.site_id,
        CASE WHEN pa IS NOT NULL THEN 'pa' || pa ELSE 'ia' || ia END AS draft_id,
        CASE WHEN pa IS NOT NULL THEN 1 ELSE 0 END AS is_direct_education,
        (SELECT min(partnership_id) FROM partnerships p WHERE p.fiscal_year = 2023 AND p.site_id = f.site_id) AS prior_partnership_id,
        CASE WHEN pa IS NOT NULL THEN (SELECT min(unit) FROM program_activities x WHERE x.program_id = f.pa)
             ELSE (SELECT min(unit) FROM indirect_activities y WHERE y.activity_id = f.ia) END AS unit_label
    FROM firsts f
)
SELECT site_id, CASE WHEN unit_label = 'CPHP (District)' THEN 'CPHP' ELSE 'Extension' END AS agency FROM drafts
