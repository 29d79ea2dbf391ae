-- Year-to-date PA participants times the number of goals, over activities with a site.
WITH pa AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM program_activities
    WHERE coalesce(contains(program_areas, 'SNAP-Ed'), false) AND NOT coalesce(lower(name) LIKE '%test%', false))
SELECT CAST(qs.quarter AS INT) AS quarter, CAST(sum(coalesce(participants_total, 0) * (
    CAST(coalesce(snap_goal_diet = 1, false) AS INT) + CAST(coalesce(snap_goal_activity = 1, false) AS INT)
    + CAST(coalesce(snap_goal_food_access = 1, false) AS INT))) AS BIGINT) AS participants
FROM pa JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON pa.q <= qs.quarter WHERE site_id IS NOT NULL GROUP BY qs.quarter
