-- Versions of partnerships over two exports: equal rows are one version, valid from the first export that shows it.
WITH shown AS (
    SELECT DISTINCT *, DATE '2024-10-13' AS day FROM partnerships_previous
    UNION ALL SELECT DISTINCT *, DATE '2024-10-25' FROM partnerships
), version AS (
    SELECT * EXCLUDE (day), min(day) AS valid_from, max(day) AS last_day FROM shown GROUP BY ALL
)
SELECT * EXCLUDE (last_day), CASE WHEN last_day = DATE '2024-10-13' THEN DATE '2024-10-25' END AS valid_to FROM version
