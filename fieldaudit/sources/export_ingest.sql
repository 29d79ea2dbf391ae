-- Rows read, accepted and quarantined per export table under the export's promises: first column and
-- required columns filled, promised-unique first columns not repeated, sessions' exact copies kept once.
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_accepted AS BIGINT) AS rows_accepted,
    CAST(rows_quarantined AS BIGINT) AS rows_quarantined
FROM (
SELECT 'staff_roster' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE roster IS NOT NULL) AS rows_accepted,
    count(*) FILTER (WHERE roster IS NULL) AS rows_quarantined FROM staff_roster
UNION ALL
SELECT 'county_units', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT county IS NOT NULL AND unit IS NOT NULL AND unit_label IS NOT NULL AND count(*) OVER (PARTITION BY county) = 1 AS ok FROM county_units)
UNION ALL
SELECT 'users', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT user_id IS NOT NULL AND email IS NOT NULL AND full_name IS NOT NULL AND is_active IS NOT NULL AND username IS NOT NULL AND count(*) OVER (PARTITION BY user_id) = 1 AS ok FROM users)
UNION ALL
SELECT 'sites', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT site_id IS NOT NULL AND created IS NOT NULL AND is_active IS NOT NULL AND count(*) OVER (PARTITION BY site_id) = 1 AS ok FROM sites)
UNION ALL
SELECT 'program_activities', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT program_id IS NOT NULL AND created IS NOT NULL AND modified IS NOT NULL AND count(*) OVER (PARTITION BY program_id) = 1 AS ok FROM program_activities)
UNION ALL
SELECT 'sessions' AS table_name, (SELECT count(*) FROM sessions) AS rows_read,
    count(*) FILTER (WHERE ok) AS rows_accepted, count(*) FILTER (WHERE NOT ok) AS rows_quarantined
FROM (SELECT session_id IS NOT NULL AND program_id IS NOT NULL AND start_date_with_time IS NOT NULL AND count(*) OVER (PARTITION BY session_id) = 1 AS ok FROM (SELECT DISTINCT * FROM sessions))
UNION ALL
SELECT 'indirect_activities', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT activity_id IS NOT NULL AND created IS NOT NULL AND modified IS NOT NULL AND count(*) OVER (PARTITION BY activity_id) = 1 AS ok FROM indirect_activities)
UNION ALL
SELECT 'channels', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT channel_id IS NOT NULL AND activity_id IS NOT NULL AND count(*) OVER (PARTITION BY channel_id) = 1 AS ok FROM channels)
UNION ALL
SELECT 'coalitions', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT coalition_id IS NOT NULL AND created IS NOT NULL AND members IS NOT NULL AND modified IS NOT NULL AND count(*) OVER (PARTITION BY coalition_id) = 1 AS ok FROM coalitions)
UNION ALL
SELECT 'partnerships', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT partnership_id IS NOT NULL AND created IS NOT NULL AND fiscal_year IS NOT NULL AND modified IS NOT NULL AND count(*) OVER (PARTITION BY partnership_id) = 1 AS ok FROM partnerships)
UNION ALL
SELECT 'pse_activities', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT pse_id IS NOT NULL AND assessments IS NOT NULL AND changes IS NOT NULL AND created IS NOT NULL AND modified IS NOT NULL AND count(*) OVER (PARTITION BY pse_id) = 1 AS ok FROM pse_activities)
UNION ALL
SELECT 'survey_responses', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT response_id IS NOT NULL AND program_id IS NOT NULL AND submitted IS NOT NULL AND count(*) OVER (PARTITION BY response_id) = 1 AS ok FROM survey_responses)
)
