-- Distinct sites per goal for every span of months of the fiscal year.
WITH months AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-09-01', INTERVAL 1 MONTH)) AS DATE) AS m
), spans AS (
    SELECT goal, a.m AS first_month, b.m AS last_month FROM months a JOIN months b ON a.m <= b.m
    CROSS JOIN (VALUES (''), ('improve_diet_quality'), ('increase_physical_activity_opportunities'), ('increase_food_access')) g(goal)
), records AS (
    SELECT created, site_id, snap_goal_diet, snap_goal_activity, snap_goal_food_access FROM program_activities
    WHERE coalesce(contains(program_areas, 'SNAP-Ed'), false) AND NOT coalesce(lower(name) LIKE '%test%', false)
    UNION ALL SELECT created, site_id, snap_goal_diet, snap_goal_activity, snap_goal_food_access FROM pse_activities
    WHERE NOT coalesce(lower(name) LIKE '%test%', false)
), sites AS (
    SELECT DISTINCT goal, CAST(date_trunc('month', created) AS DATE) AS m, site_id FROM (
        SELECT '' AS goal, created, site_id FROM records
        UNION ALL SELECT 'improve_diet_quality', created, site_id FROM records WHERE snap_goal_diet = 1
        UNION ALL SELECT 'increase_physical_activity_opportunities', created, site_id FROM records WHERE snap_goal_activity = 1
        UNION ALL SELECT 'increase_food_access', created, site_id FROM records WHERE snap_goal_food_access = 1)
)
SELECT s.goal, first_month, last_month, count(DISTINCT site_id) AS sites
FROM spans s LEFT JOIN sites x ON x.goal = s.goal AND x.m BETWEEN first_month AND last_month GROUP BY ALL
