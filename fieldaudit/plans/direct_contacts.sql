-- Year-to-date attendance of distinct sessions of SNAP-Ed program activities.
WITH pa AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM program_activities
    WHERE coalesce(contains(program_areas, 'SNAP-Ed'), false) AND NOT coalesce(lower(name) LIKE '%test%', false)), s AS (SELECT *, CASE WHEN start_date >= DATE '2023-10-01' AND start_date < DATE '2024-01-11' THEN 1 WHEN start_date >= DATE '2024-01-11' AND start_date < DATE '2024-04-11' THEN 2 WHEN start_date >= DATE '2024-04-11' AND start_date < DATE '2024-07-11' THEN 3 WHEN start_date >= DATE '2024-07-11' AND start_date < DATE '2024-10-18' THEN 4 END AS q FROM (SELECT DISTINCT * FROM sessions)
    WHERE program_id IN (SELECT program_id FROM pa))
SELECT CAST(qs.quarter AS INT) AS quarter, CAST(coalesce(sum(num_participants), 0) AS BIGINT) AS contacts
FROM s JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON s.q <= qs.quarter GROUP BY qs.quarter
