-- Year-to-date distinct sites of adopted changes of non-test PSE activities.
WITH pse AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM pse_activities WHERE NOT coalesce(lower(name) LIKE '%test%', false)),
c AS (SELECT q, x.site_id AS site_id FROM (SELECT q, unnest(changes) AS x FROM pse))
SELECT CAST(qs.quarter AS INT) AS quarter, CAST(count(DISTINCT site_id) AS BIGINT) AS sites FROM c JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON c.q <= qs.quarter
GROUP BY qs.quarter
