-- Sessions above the attendance that 99% of the earlier months' sessions of their setting don't exceed.
WITH s AS (
    SELECT DISTINCT ON (session_id) session_id, program_id, CAST(date_trunc('month', start_date_with_time) AS DATE) AS month, num_participants
    FROM sessions WHERE num_participants IS NOT NULL
), x AS (
    SELECT s.*, p.setting FROM s LEFT JOIN program_activities p USING (program_id)
), limits AS (
    SELECT m.setting, m.month, quantile_disc(x.num_participants, 0.99) AS usual_limit
    FROM (SELECT DISTINCT setting, month FROM x) m JOIN x ON x.setting IS NOT DISTINCT FROM m.setting AND x.month < m.month GROUP BY ALL
)
SELECT session_id, program_id, x.setting, x.month, num_participants, usual_limit
FROM x JOIN limits l ON x.setting IS NOT DISTINCT FROM l.setting AND x.month = l.month WHERE num_participants > usual_limit
