-- Year-to-date number of this year's SNAP-Ed partnerships.
WITH part AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM partnerships
    WHERE fiscal_year = 2024 AND coalesce(program_area = 'SNAP-Ed', false)
      AND NOT coalesce(lower(partnership_name) LIKE '%test%', false))
SELECT CAST(qs.quarter AS INT) AS quarter, CAST(count(*) AS BIGINT) AS partners FROM part JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON part.q <= qs.quarter
GROUP BY qs.quarter
