-- Findings on SNAP-Ed program activities and their distinct sessions.
WITH pa AS (
    SELECT * FROM program_activities
    WHERE coalesce(contains(program_areas, 'SNAP-Ed'), false)
      AND NOT coalesce(lower(name) LIKE '%test%', false)
      AND name IS DISTINCT FROM 'abc placeholder'
), s AS (
    SELECT DISTINCT * FROM sessions WHERE program_id IN (SELECT program_id FROM pa)
), st AS (
    SELECT program_id, count(DISTINCT session_id) AS n, coalesce(sum(num_participants), 0) AS att FROM s GROUP BY 1
), same_time AS (
    SELECT program_id, start_date_with_time FROM s GROUP BY ALL HAVING count(DISTINCT session_id) > 1
), a AS (
    SELECT pa.*, st.n, st.att,
        (coalesce(project_none, 0) = 1 AND (coalesce(project_abcs, 0) = 1 OR coalesce(project_gardens, 0) = 1
            OR coalesce(project_heat, 0) = 1 OR coalesce(project_youth_trainers, 0) = 1
            OR coalesce(project_city_groceries, 0) = 1)) AS none_plus,
        (coalesce(snap_goal_diet, 0) = 1 OR coalesce(snap_goal_activity, 0) = 1 OR coalesce(snap_goal_food_access, 0) = 1) AS has_goal
    FROM pa LEFT JOIN st USING (program_id)
)
SELECT DISTINCT program_id AS record_id, child_id, flag FROM (
    SELECT program_id, CAST(NULL AS BIGINT) AS child_id, 'activity_no_goals' AS flag FROM a WHERE NOT has_goal AND NOT none_plus
    UNION ALL SELECT program_id, NULL, 'activity_none_plus_project' FROM a WHERE none_plus
    UNION ALL SELECT program_id, NULL, 'activity_no_intervention' FROM a WHERE intervention IS NULL
    UNION ALL SELECT program_id, NULL, 'activity_wrong_intervention' FROM a
        WHERE intervention IS NOT NULL AND intervention <> 'SNAP-Ed Community Network'
    UNION ALL SELECT program_id, NULL, 'activity_vague_setting' FROM a
        WHERE setting LIKE '%Other places people%' OR setting LIKE '%Other settings people%'
    UNION ALL SELECT program_id, NULL, 'activity_summed_participants' FROM a WHERE n > 1 AND att = participants_total
    UNION ALL SELECT program_id, NULL, 'session_too_short' FROM a WHERE n IS NULL
    UNION ALL SELECT program_id, session_id, 'session_outside_year' FROM s
        WHERE start_date < DATE '2023-10-01' OR start_date > DATE '2024-09-30'
    UNION ALL SELECT program_id, session_id, 'session_no_attendance' FROM s
        WHERE start_date_with_time < TIMESTAMP '2024-10-13 00:00:00' AND num_participants IS NULL
    UNION ALL SELECT program_id, session_id, 'session_zero_attendance' FROM s
        WHERE start_date_with_time < TIMESTAMP '2024-10-13 00:00:00' AND num_participants = 0
    UNION ALL SELECT s.program_id, session_id, 'session_duplicate' FROM s
        JOIN same_time t ON s.program_id = t.program_id AND s.start_date_with_time = t.start_date_with_time
    UNION ALL SELECT program_id, session_id, 'session_too_short' FROM s WHERE length IS NULL OR length < 20
)
