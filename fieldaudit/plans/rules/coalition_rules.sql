-- Findings on in-scope coalitions and their member entries.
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
