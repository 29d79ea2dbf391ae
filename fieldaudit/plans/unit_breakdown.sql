-- Program activities by unit, setting and the quarter of their creation, at all eight levels.
WITH pa AS (
    SELECT *, CASE WHEN created < DATE '2024-01-11' THEN 1 WHEN created < DATE '2024-04-11' THEN 2 WHEN created < DATE '2024-07-11' THEN 3 ELSE 4 END AS quarter,
        replace(replace(replace(unit, ' (County)', ''), ' (District)', ''), 'Unit ', '') AS label
    FROM program_activities
    WHERE created >= DATE '2023-10-01' AND created < DATE '2024-10-18'
      AND coalesce(contains(program_areas, 'SNAP-Ed'), false) AND NOT coalesce(lower(name) LIKE '%test%', false)
), placed AS (
    SELECT * EXCLUDE (unit), CASE WHEN label IN (SELECT county FROM county_units) AND label NOT IN (SELECT unit FROM county_units)
        THEN (SELECT min(unit) FROM county_units c WHERE c.county = label) ELSE label END AS unit
    FROM pa
)
SELECT array_to_string(list_filter([CASE WHEN grouping(unit) = 0 THEN 'unit' END, CASE WHEN grouping(setting) = 0 THEN 'setting' END,
        CASE WHEN grouping(quarter) = 0 THEN 'quarter' END], lambda x: x IS NOT NULL), ',') AS level,
    unit, setting, CAST(quarter AS INT) AS quarter, count(*) AS activities, count(DISTINCT site_id) AS sites,
    CAST(sum(coalesce(participants_total, 0)) AS BIGINT) AS participants
FROM placed GROUP BY CUBE (unit, setting, quarter) HAVING count(*) > 0
