-- Per site the earliest program activity, else the earliest channel's indirect activity.
WITH c AS (SELECT site_id, program_id AS pa, CAST(NULL AS BIGINT) AS ia FROM program_activities
           UNION ALL SELECT site_id, NULL, activity_id FROM channels)
SELECT site_id, CASE WHEN min(pa) IS NOT NULL THEN 'pa' || min(pa) ELSE 'ia' || min(ia) END AS source_id
FROM c GROUP BY site_id
