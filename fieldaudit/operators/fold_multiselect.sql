-- Option columns folded into ordered lists of selected option suffixes.
SELECT program_id,
    nullif(list_filter([CASE WHEN snap_goal_diet = 1 THEN 'diet' END, CASE WHEN snap_goal_activity = 1 THEN 'activity' END,
        CASE WHEN snap_goal_food_access = 1 THEN 'food_access' END], lambda x: x IS NOT NULL), []) AS snap_ed_grant_goals,
    nullif(list_filter([CASE WHEN project_none = 1 THEN 'none' END, CASE WHEN project_abcs = 1 THEN 'abcs' END,
        CASE WHEN project_gardens = 1 THEN 'gardens' END, CASE WHEN project_heat = 1 THEN 'heat' END,
        CASE WHEN project_youth_trainers = 1 THEN 'youth_trainers' END,
        CASE WHEN project_city_groceries = 1 THEN 'city_groceries' END], lambda x: x IS NOT NULL), []) AS snap_ed_special_projects,
    nullif(list_filter([CASE WHEN fcs_team_family_life = 1 THEN 'family_life' END, CASE WHEN fcs_team_nutrition = 1 THEN 'nutrition' END,
        CASE WHEN fcs_team_consumer_econ = 1 THEN 'consumer_econ' END, CASE WHEN fcs_team_snap_ed = 1 THEN 'snap_ed' END,
        CASE WHEN fcs_team_efnep = 1 THEN 'efnep' END], lambda x: x IS NOT NULL), []) AS fcs_program_team,
    nullif(list_filter([CASE WHEN fcs_goal_diet = 1 THEN 'diet' END, CASE WHEN fcs_goal_activity = 1 THEN 'activity' END,
        CASE WHEN fcs_goal_food_access = 1 THEN 'food_access' END], lambda x: x IS NOT NULL), []) AS fcs_grant_goals
FROM program_activities
