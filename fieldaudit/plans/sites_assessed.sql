-- Year-to-date distinct sites of all assessments, placed by their baseline date.
WITH a AS (SELECT x.site_id AS site_id, x.baseline_date AS bd FROM (SELECT unnest(assessments) AS x FROM pse_activities)),
b AS (SELECT site_id, CASE WHEN bd >= DATE '2023-10-01' AND bd < DATE '2024-01-11' THEN 1 WHEN bd >= DATE '2024-01-11' AND bd < DATE '2024-04-11' THEN 2 WHEN bd >= DATE '2024-04-11' AND bd < DATE '2024-07-11' THEN 3 WHEN bd >= DATE '2024-07-11' AND bd < DATE '2024-10-18' THEN 4 END AS q FROM a)
SELECT CAST(qs.quarter AS INT) AS quarter, CAST(count(DISTINCT site_id) AS BIGINT) AS sites FROM b JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON b.q <= qs.quarter
GROUP BY qs.quarter
