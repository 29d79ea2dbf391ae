-- Every program activity repeated for each report quarter from its first quarter on.
WITH a AS (SELECT program_id, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS first_quarter FROM program_activities)
SELECT program_id, first_quarter, CAST(quarter AS INT) AS report_quarter FROM a JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON a.first_quarter <= qs.quarter
UNION ALL
SELECT program_id, first_quarter, CAST(NULL AS INT) FROM a WHERE first_quarter IS NULL
