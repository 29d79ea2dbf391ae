-- Findings on SNAP-Ed indirect activities and their channels.
WITH ia AS (
    SELECT * FROM indirect_activities
    WHERE coalesce(program_area = 'SNAP-Ed', false) AND NOT coalesce(lower(title) LIKE '%test%', false)
), ch AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id, coalesce(description, ''), site_id) AS same_n
    FROM channels
    WHERE NOT coalesce(lower(activity) LIKE '%test%', false) AND activity_id IN (SELECT activity_id FROM ia)
), grp AS (
    SELECT reported_by_email AS e, type AS t, count(*) AS n FROM ia GROUP BY ALL
), a AS (
    SELECT ia.*, g.n AS type_n,
        (coalesce(snap_goal_diet, 0) = 1 OR coalesce(snap_goal_activity, 0) = 1 OR coalesce(snap_goal_food_access, 0) = 1) AS has_goal,
        NOT EXISTS (SELECT 1 FROM ch WHERE ch.activity_id = ia.activity_id) AS no_channels
    FROM ia JOIN grp g ON ia.reported_by_email IS NOT DISTINCT FROM g.e AND ia.type IS NOT DISTINCT FROM g.t
)
SELECT DISTINCT activity_id AS record_id, child_id, flag FROM (
    SELECT activity_id, CAST(NULL AS BIGINT) AS child_id, 'indirect_duplicate_type' AS flag FROM a WHERE type_n > 1 AND has_goal
    UNION ALL SELECT activity_id, NULL, 'indirect_no_goals' FROM a WHERE NOT has_goal
    UNION ALL SELECT activity_id, NULL, 'channel_no_date' FROM a WHERE no_channels
    UNION ALL SELECT activity_id, NULL, 'channel_no_reach' FROM a WHERE no_channels
    UNION ALL SELECT activity_id, channel_id, 'channel_no_date' FROM ch
        WHERE NOT regexp_matches(coalesce(description, ''), 'Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec|[0-9]/|-|.[0-9][0-9]')
    UNION ALL SELECT activity_id, channel_id, 'channel_newly_reached' FROM ch WHERE newly_reached <> 0
    UNION ALL SELECT activity_id, channel_id, 'channel_no_reach' FROM ch WHERE coalesce(reach, 0) = 0
    UNION ALL SELECT activity_id, channel_id, 'channel_duplicate' FROM ch WHERE same_n > 1
    UNION ALL SELECT activity_id, channel_id, 'channel_hard_copy' FROM ch
        WHERE channel = 'Hard copy materials (e.g. flyers, pamphlets, activity books, posters, banners, postcards, recipe cards, or newsletters for mailings)'
)
