-- Year-to-date channel reach of SNAP-Ed indirect activities.
WITH ia AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM indirect_activities
    WHERE coalesce(program_area = 'SNAP-Ed', false) AND NOT coalesce(lower(title) LIKE '%test%', false))
SELECT CAST(qs.quarter AS INT) AS quarter, CAST(coalesce(sum(c.reach), 0) AS BIGINT) AS contacts
FROM channels c JOIN ia USING (activity_id) JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON ia.q <= qs.quarter GROUP BY qs.quarter
