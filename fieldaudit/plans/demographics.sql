-- Year-to-date participants per race and ethnicity group with half-even rounded percents.
WITH pa AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM program_activities
    WHERE coalesce(contains(program_areas, 'SNAP-Ed'), false) AND NOT coalesce(lower(name) LIKE '%test%', false)),
y AS (SELECT qs.quarter,
        sum(coalesce(participants_total, 0)) AS total,
        sum(coalesce(participants_race_amerind, 0)) AS amerind, sum(coalesce(participants_race_asian, 0)) AS asian,
        sum(coalesce(participants_race_black, 0)) AS black, sum(coalesce(participants_race_hawpac, 0)) AS hawpac,
        sum(coalesce(participants_race_white, 0)) AS white, sum(coalesce(participants_hispanic, 0)) AS hispanic,
        sum(coalesce(participants_non_hispanic, 0)) AS non_hispanic
      FROM pa JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON pa.q <= qs.quarter GROUP BY qs.quarter),
l AS (
    SELECT quarter, total, 'amerind' AS grp, amerind AS p FROM y UNION ALL SELECT quarter, total, 'asian', asian FROM y
    UNION ALL SELECT quarter, total, 'black', black FROM y UNION ALL SELECT quarter, total, 'hawpac', hawpac FROM y
    UNION ALL SELECT quarter, total, 'white', white FROM y UNION ALL SELECT quarter, total, 'hispanic', hispanic FROM y
    UNION ALL SELECT quarter, total, 'non_hispanic', non_hispanic FROM y
)
SELECT CAST(quarter AS INT) AS quarter, grp, CAST(p AS BIGINT) AS participants,
    CASE WHEN total = 0 THEN NULL ELSE CAST(round_even(100.0 * p / total, 0) AS DOUBLE) END AS percent
FROM l
