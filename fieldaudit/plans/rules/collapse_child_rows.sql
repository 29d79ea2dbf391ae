-- Flagged activity-session rows reduced for display: rows with a child flag, plus each activity's
-- first flagged row without one; record flags count on every session row of their activity.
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
    SELECT program_id, start_date_with_time, count(DISTINCT session_id) AS k FROM s GROUP BY ALL
), rec AS (
    SELECT pa.program_id, st.n,
        CAST(coalesce(snap_goal_diet, 0) <> 1 AND coalesce(snap_goal_activity, 0) <> 1 AND coalesce(snap_goal_food_access, 0) <> 1
             AND NOT (coalesce(project_none, 0) = 1 AND (coalesce(project_abcs, 0) = 1 OR coalesce(project_gardens, 0) = 1
                  OR coalesce(project_heat, 0) = 1 OR coalesce(project_youth_trainers, 0) = 1 OR coalesce(project_city_groceries, 0) = 1)) AS INT)
        + CAST(coalesce(project_none, 0) = 1 AND (coalesce(project_abcs, 0) = 1 OR coalesce(project_gardens, 0) = 1
                  OR coalesce(project_heat, 0) = 1 OR coalesce(project_youth_trainers, 0) = 1 OR coalesce(project_city_groceries, 0) = 1) AS INT)
        + CAST(intervention IS NULL AS INT)
        + CAST(coalesce(intervention IS NOT NULL AND intervention <> 'SNAP-Ed Community Network', false) AS INT)
        + CAST(coalesce(setting LIKE '%Other places people%' OR setting LIKE '%Other settings people%', false) AS INT)
        + CAST(coalesce(st.n > 1 AND st.att = participants_total, false) AS INT) AS rf
    FROM pa LEFT JOIN st USING (program_id)
), sf AS (
    SELECT s.program_id, s.session_id,
        bool_or(coalesce(start_date < DATE '2023-10-01' OR start_date > DATE '2024-09-30', false)) AS f1,
        bool_or(coalesce(s.start_date_with_time < TIMESTAMP '2024-10-13' AND num_participants IS NULL, false)) AS f2,
        bool_or(coalesce(s.start_date_with_time < TIMESTAMP '2024-10-13' AND num_participants = 0, false)) AS f3,
        bool_or(coalesce(t.k > 1, false)) AS f4,
        bool_or(coalesce(length < 20, true)) AS f5
    FROM s JOIN same_time t ON s.program_id = t.program_id AND s.start_date_with_time IS NOT DISTINCT FROM t.start_date_with_time
    GROUP BY 1, 2
), rows AS (
    SELECT sf.program_id, sf.session_id, rec.rf + f1::INT + f2::INT + f3::INT + f4::INT + f5::INT AS n_flags,
        f1 OR f2 OR f3 OR f5 AS child
    FROM sf JOIN rec USING (program_id)
), flagged AS (SELECT * FROM rows WHERE n_flags > 0)
SELECT program_id, session_id, CAST(n_flags AS INT) AS n_flags FROM flagged
WHERE child OR session_id = (SELECT min(session_id) FROM flagged f2 WHERE f2.program_id = flagged.program_id AND NOT f2.child)
UNION ALL
SELECT program_id, CAST(NULL AS BIGINT), CAST(rf + 1 AS INT) FROM rec WHERE n IS NULL
