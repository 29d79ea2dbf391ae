-- Findings on PSE site activities, their needs assessments and adopted changes.
WITH p AS (
    SELECT * FROM pse_activities
    WHERE NOT coalesce(lower(name) LIKE '%test%', false) AND site_name IS DISTINCT FROM 'abc placeholder'
), site_n AS (
    SELECT site_id, count(*) AS n FROM p GROUP BY site_id
), a AS (
    SELECT p.*, site_n.n AS site_n FROM p JOIN site_n ON p.site_id IS NOT DISTINCT FROM site_n.site_id
), nre AS (
    SELECT pse_id, x.assessment_id AS assessment_id, x.assessment_type AS assessment_type, x.assessment_tool AS tool,
        x.baseline_score AS bs, x.baseline_date AS bd, x.follow_up_date AS fd, x.follow_up_score AS fs
    FROM (SELECT pse_id, unnest(assessments) AS x FROM p)
    WHERE x.assessment_type = 'Needs assessment/environmental scan'
)
SELECT DISTINCT pse_id AS record_id, child_id, flag FROM (
    SELECT pse_id, CAST(NULL AS BIGINT) AS child_id, 'pse_stale_planning' AS flag FROM a
        WHERE start_fiscal_year IS DISTINCT FROM 2024 AND planning_sites_agreed = 1
    UNION ALL SELECT pse_id, NULL, 'pse_wrong_area' FROM a WHERE program_area = 'Family Consumer Science'
    UNION ALL SELECT pse_id, NULL, 'pse_duplicate_site' FROM a WHERE site_n > 1 AND pse_unit IS DISTINCT FROM 'CPHP (District)'
    UNION ALL SELECT pse_id, NULL, 'pse_wrong_intervention' FROM a WHERE intervention IS DISTINCT FROM 'SNAP-Ed Community Network'
    UNION ALL SELECT pse_id, NULL, 'pse_no_goals' FROM a
        WHERE coalesce(snap_goal_diet, 0) <> 1 AND coalesce(snap_goal_activity, 0) <> 1 AND coalesce(snap_goal_food_access, 0) <> 1
    UNION ALL SELECT pse_id, NULL, 'pse_change_no_reach' FROM a WHERE coalesce(len(changes), 0) > 0 AND total_reach IS NULL
    UNION ALL SELECT pse_id, assessment_id, 'assessment_no_baseline_score' FROM nre
        WHERE bs IS NULL AND NOT coalesce(contains(tool, 'SLAQ'), false)
    UNION ALL SELECT pse_id, assessment_id, 'assessment_no_baseline_date' FROM nre WHERE bd IS NULL
    UNION ALL SELECT pse_id, assessment_id, 'assessment_no_followup_score' FROM nre WHERE fd IS NOT NULL AND fs IS NULL
    UNION ALL SELECT pse_id, assessment_id, 'assessment_no_followup_date' FROM nre WHERE fs IS NOT NULL AND fd IS NULL
)
