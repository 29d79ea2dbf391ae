-- Year-to-date sum over sites (nulls one group) of the greatest PSE reach.
WITH pse AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM pse_activities WHERE NOT coalesce(lower(name) LIKE '%test%', false)),
per_site AS (SELECT qs.quarter, site_id, max(total_reach) AS r FROM pse JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON pse.q <= qs.quarter GROUP BY ALL)
SELECT CAST(quarter AS INT) AS quarter, CAST(coalesce(sum(r), 0) AS BIGINT) AS reach FROM per_site GROUP BY quarter
