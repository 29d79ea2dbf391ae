-- Per program activity: distinct sessions and their summed attendance, zero without sessions.
WITH s AS (SELECT DISTINCT * FROM sessions),
st AS (SELECT program_id, count(DISTINCT session_id) AS n, coalesce(sum(num_participants), 0) AS att FROM s GROUP BY 1)
SELECT program_id, CAST(coalesce(n, 0) AS BIGINT) AS sessions, CAST(coalesce(att, 0) AS BIGINT) AS attendance, participants_total
FROM program_activities LEFT JOIN st USING (program_id)
