-- Per (quarter, goal, site) the greater of PA participants and the top PSE record's reach (last goal only).
WITH pa AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM program_activities
    WHERE coalesce(contains(program_areas, 'SNAP-Ed'), false) AND NOT coalesce(lower(name) LIKE '%test%', false)), pse AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM pse_activities WHERE NOT coalesce(lower(name) LIKE '%test%', false)),
pa_side AS (
    SELECT qs.quarter, goal, site_id, sum(coalesce(participants_total, 0)) AS pa_reach
    FROM (SELECT q, site_id, participants_total, unnest(list_filter([CASE WHEN snap_goal_diet = 1 THEN 'improve_diet_quality' END,
        CASE WHEN snap_goal_activity = 1 THEN 'increase_physical_activity_opportunities' END,
        CASE WHEN snap_goal_food_access = 1 THEN 'increase_food_access' END], lambda x: x IS NOT NULL)) AS goal FROM pa) x
    JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON x.q <= qs.quarter WHERE site_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT qs.quarter, site_id, total_reach, list_filter([CASE WHEN snap_goal_diet = 1 THEN 'improve_diet_quality' END,
        CASE WHEN snap_goal_activity = 1 THEN 'increase_physical_activity_opportunities' END,
        CASE WHEN snap_goal_food_access = 1 THEN 'increase_food_access' END], lambda x: x IS NOT NULL) AS goals,
        row_number() OVER (PARTITION BY qs.quarter, site_id ORDER BY total_reach DESC NULLS LAST, pse_id DESC) AS rn
    FROM pse JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON pse.q <= qs.quarter WHERE site_id IS NOT NULL
),
pse_side AS (
    SELECT quarter, goals[len(goals)] AS goal, site_id, total_reach AS pse_reach
    FROM ranked WHERE rn = 1 AND len(goals) > 0 AND total_reach IS NOT NULL
),
both_sides AS (
    SELECT coalesce(a.quarter, b.quarter) AS quarter, coalesce(a.goal, b.goal) AS goal,
        greatest(a.pa_reach, b.pse_reach) AS r
    FROM pa_side a FULL JOIN pse_side b ON a.quarter = b.quarter AND a.goal = b.goal AND a.site_id = b.site_id
)
SELECT CAST(quarter AS INT) AS quarter, goal, CAST(sum(r) AS BIGINT) AS reach FROM both_sides GROUP BY ALL
