-- Share of counted PSE activities with an adopted change, for quarters with one.
WITH pse AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM pse_activities WHERE NOT coalesce(lower(name) LIKE '%test%', false)),
y AS (SELECT qs.quarter, pse_id, coalesce(len(changes), 0) > 0 AS has_change FROM pse JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON pse.q <= qs.quarter),
r AS (SELECT quarter, count(DISTINCT CASE WHEN has_change THEN pse_id END) AS w, count(DISTINCT pse_id) AS t FROM y GROUP BY quarter)
SELECT CAST(quarter AS INT) AS quarter, CAST(w AS BIGINT) AS with_change, CAST(t AS BIGINT) AS total,
    100.0 * w / t AS percent
FROM r WHERE w > 0
