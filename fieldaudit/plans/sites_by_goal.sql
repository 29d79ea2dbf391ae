-- Year-to-date sites per goal over distinct (quarter, goal list, site) of PA and PSE records.
WITH pa AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM program_activities
    WHERE coalesce(contains(program_areas, 'SNAP-Ed'), false) AND NOT coalesce(lower(name) LIKE '%test%', false)), pse AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM pse_activities WHERE NOT coalesce(lower(name) LIKE '%test%', false)),
rows AS (SELECT q, list_filter([CASE WHEN snap_goal_diet = 1 THEN 'improve_diet_quality' END,
        CASE WHEN snap_goal_activity = 1 THEN 'increase_physical_activity_opportunities' END,
        CASE WHEN snap_goal_food_access = 1 THEN 'increase_food_access' END], lambda x: x IS NOT NULL) AS goals, site_id FROM pa UNION ALL SELECT q, list_filter([CASE WHEN snap_goal_diet = 1 THEN 'improve_diet_quality' END,
        CASE WHEN snap_goal_activity = 1 THEN 'increase_physical_activity_opportunities' END,
        CASE WHEN snap_goal_food_access = 1 THEN 'increase_food_access' END], lambda x: x IS NOT NULL), site_id FROM pse),
d AS (SELECT DISTINCT qs.quarter, goals, site_id FROM rows JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON rows.q <= qs.quarter
      WHERE site_id IS NOT NULL AND len(goals) > 0)
SELECT CAST(quarter AS INT) AS quarter, goal, CAST(count(*) AS BIGINT) AS sites
FROM (SELECT quarter, unnest(goals) AS goal FROM d) GROUP BY ALL
