-- Every module's rule findings in long form with owner email and mapped unit.
WITH raw AS (
SELECT 'Coalitions' AS module, f.record_id, f.child_id, f.flag,
    lower(trim(r.reported_by_email)) AS owner_email, r.coalition_unit AS unit_label
FROM (
WITH staff AS (
    SELECT lower(trim(email)) AS e FROM staff_roster WHERE roster <> 'supervisor' AND email IS NOT NULL
    UNION SELECT lower(trim(netid) || '@ext.example.edu') FROM staff_roster WHERE roster = 'former' AND netid IS NOT NULL
), c AS (
    SELECT * FROM coalitions
    WHERE (coalesce(program_area = 'SNAP-Ed', false) OR lower(trim(reported_by_email)) IN (SELECT e FROM staff))
      AND NOT coalesce(lower(coalition_name) LIKE '%test%', false)
), lex AS (
    SELECT DISTINCT split_part(full_name, ' ', 1) AS w FROM users
    WHERE full_name IS NOT NULL AND split_part(full_name, ' ', 1) <> ''
), m AS (
    SELECT coalition_id, x.member_id AS member_id, x.name AS name, x.type AS type, x.site_id AS site_id
    FROM (SELECT coalition_id, unnest(members) AS x FROM c)
)
SELECT DISTINCT coalition_id AS record_id, child_id, flag FROM (
    SELECT coalition_id, CAST(NULL AS BIGINT) AS child_id, 'coalition_no_plan' AS flag FROM c WHERE action_plan_name IS NULL
    UNION ALL SELECT coalition_id, NULL, 'coalition_wrong_area' FROM c WHERE program_area IS DISTINCT FROM 'SNAP-Ed'
    UNION ALL SELECT coalition_id, NULL, 'coalition_no_goals' FROM c
        WHERE coalesce(snap_goal_diet, 0) <> 1 AND coalesce(snap_goal_activity, 0) <> 1 AND coalesce(snap_goal_food_access, 0) <> 1
    UNION ALL SELECT coalition_id, NULL, 'coalition_no_members' FROM c WHERE coalesce(len(members), 0) = 0
    UNION ALL SELECT coalition_id, NULL, 'member_no_site' FROM c WHERE coalesce(len(members), 0) = 0
    UNION ALL SELECT coalition_id, member_id, 'member_no_site' FROM m
        WHERE type IS DISTINCT FROM 'Community members/individuals' AND site_id IS NULL
    UNION ALL SELECT coalition_id, member_id, 'member_personal_name' FROM m
        WHERE length(name) - length(replace(name, ' ', '')) = 1
          AND EXISTS (SELECT 1 FROM lex WHERE ends_with(split_part(m.name, ' ', 1), lex.w))
          AND NOT (name LIKE '%University%' OR name LIKE '%Hospital%' OR name LIKE '%YMCA%' OR name LIKE '%Center%'
                   OR name LIKE '%County%' OR name LIKE '%Elementary%' OR name LIKE '%Foundation%' OR name LIKE '%Church%'
                   OR name LIKE '%Club%' OR name LIKE '%Daycare%' OR name LIKE '%Housing%' OR name LIKE '%SNAP-Ed%')
)
) f JOIN (SELECT DISTINCT coalition_id, reported_by_email, coalition_unit FROM coalitions) r ON r.coalition_id = f.record_id
UNION ALL
SELECT 'Indirect Activities' AS module, f.record_id, f.child_id, f.flag,
    lower(trim(r.reported_by_email)) AS owner_email, r.unit AS unit_label
FROM (
WITH ia AS (
    SELECT * FROM indirect_activities
    WHERE coalesce(program_area = 'SNAP-Ed', false) AND NOT coalesce(lower(title) LIKE '%test%', false)
), ch AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id, coalesce(description, ''), site_id) AS same_n
    FROM channels
    WHERE NOT coalesce(lower(activity) LIKE '%test%', false) AND activity_id IN (SELECT activity_id FROM ia)
), grp AS (
    SELECT reported_by_email AS e, type AS t, count(*) AS n FROM ia GROUP BY ALL
), a AS (
    SELECT ia.*, g.n AS type_n,
        (coalesce(snap_goal_diet, 0) = 1 OR coalesce(snap_goal_activity, 0) = 1 OR coalesce(snap_goal_food_access, 0) = 1) AS has_goal,
        NOT EXISTS (SELECT 1 FROM ch WHERE ch.activity_id = ia.activity_id) AS no_channels
    FROM ia JOIN grp g ON ia.reported_by_email IS NOT DISTINCT FROM g.e AND ia.type IS NOT DISTINCT FROM g.t
)
SELECT DISTINCT activity_id AS record_id, child_id, flag FROM (
    SELECT activity_id, CAST(NULL AS BIGINT) AS child_id, 'indirect_duplicate_type' AS flag FROM a WHERE type_n > 1 AND has_goal
    UNION ALL SELECT activity_id, NULL, 'indirect_no_goals' FROM a WHERE NOT has_goal
    UNION ALL SELECT activity_id, NULL, 'channel_no_date' FROM a WHERE no_channels
    UNION ALL SELECT activity_id, NULL, 'channel_no_reach' FROM a WHERE no_channels
    UNION ALL SELECT activity_id, channel_id, 'channel_no_date' FROM ch
        WHERE NOT regexp_matches(coalesce(description, ''), 'Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec|[0-9]/|-|.[0-9][0-9]')
    UNION ALL SELECT activity_id, channel_id, 'channel_newly_reached' FROM ch WHERE newly_reached <> 0
    UNION ALL SELECT activity_id, channel_id, 'channel_no_reach' FROM ch WHERE coalesce(reach, 0) = 0
    UNION ALL SELECT activity_id, channel_id, 'channel_duplicate' FROM ch WHERE same_n > 1
    UNION ALL SELECT activity_id, channel_id, 'channel_hard_copy' FROM ch
        WHERE channel = 'Hard copy materials (e.g. flyers, pamphlets, activity books, posters, banners, postcards, recipe cards, or newsletters for mailings)'
)
) f JOIN (SELECT DISTINCT activity_id, reported_by_email, unit FROM indirect_activities) r ON r.activity_id = f.record_id
UNION ALL
SELECT 'Partnerships' AS module, f.record_id, f.child_id, f.flag,
    lower(trim(r.reported_by_email)) AS owner_email, r.partnership_unit AS unit_label
FROM (
WITH staff AS (
    SELECT lower(trim(email)) AS e FROM staff_roster WHERE roster <> 'supervisor' AND email IS NOT NULL
    UNION SELECT lower(trim(netid) || '@ext.example.edu') FROM staff_roster WHERE roster = 'former' AND netid IS NOT NULL
), p AS (
    SELECT * FROM partnerships
    WHERE fiscal_year = 2024
      AND (coalesce(program_area = 'SNAP-Ed', false) OR lower(trim(reported_by_email)) IN (SELECT e FROM staff))
      AND NOT coalesce(lower(partnership_name) LIKE '%test%', false)
)
SELECT DISTINCT partnership_id AS record_id, CAST(NULL AS BIGINT) AS child_id, flag FROM (
    SELECT partnership_id, 'partnership_no_plan' AS flag FROM p WHERE action_plan_name IS NULL
    UNION ALL SELECT partnership_id, 'partnership_no_intervention' FROM p
        WHERE is_direct_ed_intervention = 0 AND is_pse_intervention = 0
    UNION ALL SELECT partnership_id, 'partnership_wrong_area' FROM p WHERE program_area IS DISTINCT FROM 'SNAP-Ed'
    UNION ALL SELECT partnership_id, 'partnership_no_goals' FROM p
        WHERE coalesce(snap_goal_diet, 0) <> 1 AND coalesce(snap_goal_activity, 0) <> 1 AND coalesce(snap_goal_food_access, 0) <> 1
    UNION ALL SELECT partnership_id, 'partnership_no_depth' FROM p WHERE relationship_depth IS NULL
)
) f JOIN (SELECT DISTINCT partnership_id, reported_by_email, partnership_unit FROM partnerships) r ON r.partnership_id = f.record_id
UNION ALL
SELECT 'Program Activities' AS module, f.record_id, f.child_id, f.flag,
    lower(trim(r.reported_by_email)) AS owner_email, r.unit AS unit_label
FROM (
WITH pa AS (
    SELECT * FROM program_activities
    WHERE coalesce(contains(program_areas, 'SNAP-Ed'), false)
      AND NOT coalesce(lower(name) LIKE '%test%', false)
      AND name IS DISTINCT FROM 'abc placeholder'
), s AS (
    SELECT DISTINCT * FROM sessions WHERE program_id IN (SELECT program_id FROM pa)
), st AS (
    SELECT program_id, count(DISTINCT session_id) AS n, coalesce(sum(num_participants), 0) AS att FROM s GROUP BY 1
), same_time AS (
    SELECT program_id, start_date_with_time FROM s GROUP BY ALL HAVING count(DISTINCT session_id) > 1
), a AS (
    SELECT pa.*, st.n, st.att,
        (coalesce(project_none, 0) = 1 AND (coalesce(project_abcs, 0) = 1 OR coalesce(project_gardens, 0) = 1
            OR coalesce(project_heat, 0) = 1 OR coalesce(project_youth_trainers, 0) = 1
            OR coalesce(project_city_groceries, 0) = 1)) AS none_plus,
        (coalesce(snap_goal_diet, 0) = 1 OR coalesce(snap_goal_activity, 0) = 1 OR coalesce(snap_goal_food_access, 0) = 1) AS has_goal
    FROM pa LEFT JOIN st USING (program_id)
)
SELECT DISTINCT program_id AS record_id, child_id, flag FROM (
    SELECT program_id, CAST(NULL AS BIGINT) AS child_id, 'activity_no_goals' AS flag FROM a WHERE NOT has_goal AND NOT none_plus
    UNION ALL SELECT program_id, NULL, 'activity_none_plus_project' FROM a WHERE none_plus
    UNION ALL SELECT program_id, NULL, 'activity_no_intervention' FROM a WHERE intervention IS NULL
    UNION ALL SELECT program_id, NULL, 'activity_wrong_intervention' FROM a
        WHERE intervention IS NOT NULL AND intervention <> 'SNAP-Ed Community Network'
    UNION ALL SELECT program_id, NULL, 'activity_vague_setting' FROM a
        WHERE setting LIKE '%Other places people%' OR setting LIKE '%Other settings people%'
    UNION ALL SELECT program_id, NULL, 'activity_summed_participants' FROM a WHERE n > 1 AND att = participants_total
    UNION ALL SELECT program_id, NULL, 'session_too_short' FROM a WHERE n IS NULL
    UNION ALL SELECT program_id, session_id, 'session_outside_year' FROM s
        WHERE start_date < DATE '2023-10-01' OR start_date > DATE '2024-09-30'
    UNION ALL SELECT program_id, session_id, 'session_no_attendance' FROM s
        WHERE start_date_with_time < TIMESTAMP '2024-10-13 00:00:00' AND num_participants IS NULL
    UNION ALL SELECT program_id, session_id, 'session_zero_attendance' FROM s
        WHERE start_date_with_time < TIMESTAMP '2024-10-13 00:00:00' AND num_participants = 0
    UNION ALL SELECT s.program_id, session_id, 'session_duplicate' FROM s
        JOIN same_time t ON s.program_id = t.program_id AND s.start_date_with_time = t.start_date_with_time
    UNION ALL SELECT program_id, session_id, 'session_too_short' FROM s WHERE length IS NULL OR length < 20
)
) f JOIN (SELECT DISTINCT program_id, reported_by_email, unit FROM program_activities) r ON r.program_id = f.record_id
UNION ALL
SELECT 'Program Activities' AS module, f.record_id, f.child_id, 'activity_no_goals' AS flag,
    lower(trim(r.reported_by_email)) AS owner_email, r.unit AS unit_label
FROM (
{fcs_activity_rules}
) f JOIN (SELECT DISTINCT program_id, reported_by_email, unit FROM program_activities) r ON r.program_id = f.record_id
UNION ALL
SELECT 'PSE Site Activities' AS module, f.record_id, f.child_id, f.flag,
    lower(trim(r.reported_by_email)) AS owner_email, r.pse_unit AS unit_label
FROM (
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
) f JOIN (SELECT DISTINCT pse_id, reported_by_email, pse_unit FROM pse_activities) r ON r.pse_id = f.record_id
), findings AS (
    SELECT DISTINCT module, record_id, child_id, flag, owner_email,
        CASE WHEN st IN (SELECT county FROM county_units) AND st NOT IN (SELECT unit FROM county_units)
             THEN (SELECT min(unit) FROM county_units c WHERE c.county = x.st) ELSE st END AS unit
    FROM (SELECT *, replace(replace(replace(unit_label, ' (County)', ''), ' (District)', ''), 'Unit ', '') AS st FROM raw) x
)
SELECT * FROM findings
