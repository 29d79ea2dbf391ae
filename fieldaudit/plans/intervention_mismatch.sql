-- Current SNAP-Ed partnerships whose intervention flags contradict activities at their site.
WITH p AS (SELECT * FROM partnerships WHERE fiscal_year = 2024 AND program_area = 'SNAP-Ed'),
f AS (
    SELECT p.partnership_id, p.is_direct_ed_intervention, p.is_pse_intervention,
        CAST(EXISTS (SELECT 1 FROM program_activities a WHERE coalesce(contains(a.program_areas, 'SNAP-Ed'), false)
            AND a.site_id IS NOT DISTINCT FROM p.site_id) AS INT) AS has_pa,
        CAST(EXISTS (SELECT 1 FROM channels c JOIN indirect_activities i USING (activity_id)
            WHERE i.program_area = 'SNAP-Ed' AND c.site_id IS NOT DISTINCT FROM p.site_id) AS INT) AS has_ia,
        CAST(EXISTS (SELECT 1 FROM pse_activities x WHERE x.site_id IS NOT DISTINCT FROM p.site_id) AS INT) AS has_pse
    FROM p
)
SELECT * FROM f WHERE (is_direct_ed_intervention = 0 AND has_ia = 1) OR (is_pse_intervention = 0 AND has_pse = 1)
