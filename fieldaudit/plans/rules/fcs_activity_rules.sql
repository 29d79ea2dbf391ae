-- FCS program activities served by the SNAP-Ed team with no FCS grant goal.
SELECT DISTINCT program_id AS record_id, CAST(NULL AS BIGINT) AS child_id, 'fcs_activity_no_goals' AS flag
FROM program_activities
WHERE coalesce(contains(program_areas, 'Family Consumer Science'), false)
  AND fcs_team_snap_ed = 1
  AND coalesce(fcs_goal_diet, 0) <> 1 AND coalesce(fcs_goal_activity, 0) <> 1 AND coalesce(fcs_goal_food_access, 0) <> 1
