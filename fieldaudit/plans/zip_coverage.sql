-- Year-to-date distinct ZIP codes over members, channels, PA, partnerships and PSE.
WITH co AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM coalitions
    WHERE coalesce(program_area = 'SNAP-Ed', false) AND NOT coalesce(lower(coalition_name) LIKE '%test%', false)), ia AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM indirect_activities
    WHERE coalesce(program_area = 'SNAP-Ed', false) AND NOT coalesce(lower(title) LIKE '%test%', false)), pa AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM program_activities
    WHERE coalesce(contains(program_areas, 'SNAP-Ed'), false) AND NOT coalesce(lower(name) LIKE '%test%', false)), part AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM partnerships
    WHERE fiscal_year = 2024 AND coalesce(program_area = 'SNAP-Ed', false)
      AND NOT coalesce(lower(partnership_name) LIKE '%test%', false)), pse AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM pse_activities WHERE NOT coalesce(lower(name) LIKE '%test%', false)),
z AS (
    SELECT q, x.site_zip AS zip FROM (SELECT q, unnest(members) AS x FROM co)
    UNION ALL SELECT ia.q, c.site_zip FROM channels c JOIN ia USING (activity_id)
    UNION ALL SELECT q, site_zip FROM pa
    UNION ALL SELECT q, site_zip FROM part
    UNION ALL SELECT q, site_zip FROM pse
)
SELECT CAST(qs.quarter AS INT) AS quarter, CAST(count(DISTINCT zip) AS BIGINT) AS zips FROM z JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON z.q <= qs.quarter
GROUP BY qs.quarter
