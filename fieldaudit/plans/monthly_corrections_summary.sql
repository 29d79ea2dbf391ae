-- Findings per module and flag, zero counts included, plus a Total of distinct flagged rows per module.
WITH findings AS (
{monthly_corrections_findings}
), catalogue(module, flag) AS (VALUES
    ('Coalitions', 'coalition_no_plan'),
    ('Coalitions', 'coalition_wrong_area'),
    ('Coalitions', 'coalition_no_goals'),
    ('Coalitions', 'coalition_no_members'),
    ('Coalitions', 'member_no_site'),
    ('Coalitions', 'member_personal_name'),
    ('Indirect Activities', 'indirect_duplicate_type'),
    ('Indirect Activities', 'indirect_no_goals'),
    ('Indirect Activities', 'channel_no_date'),
    ('Indirect Activities', 'channel_newly_reached'),
    ('Indirect Activities', 'channel_no_reach'),
    ('Indirect Activities', 'channel_duplicate'),
    ('Indirect Activities', 'channel_hard_copy'),
    ('Partnerships', 'partnership_no_plan'),
    ('Partnerships', 'partnership_no_intervention'),
    ('Partnerships', 'partnership_wrong_area'),
    ('Partnerships', 'partnership_no_goals'),
    ('Partnerships', 'partnership_no_depth'),
    ('Program Activities', 'session_outside_year'),
    ('Program Activities', 'session_no_attendance'),
    ('Program Activities', 'session_zero_attendance'),
    ('Program Activities', 'session_duplicate'),
    ('Program Activities', 'session_too_short'),
    ('Program Activities', 'activity_no_goals'),
    ('Program Activities', 'activity_none_plus_project'),
    ('Program Activities', 'activity_no_intervention'),
    ('Program Activities', 'activity_wrong_intervention'),
    ('Program Activities', 'activity_vague_setting'),
    ('Program Activities', 'activity_summed_participants'),
    ('PSE Site Activities', 'pse_stale_planning'),
    ('PSE Site Activities', 'pse_wrong_area'),
    ('PSE Site Activities', 'pse_duplicate_site'),
    ('PSE Site Activities', 'pse_wrong_intervention'),
    ('PSE Site Activities', 'pse_no_goals'),
    ('PSE Site Activities', 'assessment_no_baseline_score'),
    ('PSE Site Activities', 'assessment_no_baseline_date'),
    ('PSE Site Activities', 'assessment_no_followup_score'),
    ('PSE Site Activities', 'assessment_no_followup_date'),
    ('PSE Site Activities', 'pse_change_no_reach')
)
SELECT c.module, c.flag, CAST((SELECT count(*) FROM (SELECT DISTINCT record_id, child_id FROM findings f
        WHERE f.module = c.module AND f.flag = c.flag)) AS BIGINT) AS findings
FROM catalogue c
UNION ALL
SELECT m.module, 'Total', CAST((SELECT count(*) FROM (SELECT DISTINCT record_id, child_id FROM findings f WHERE f.module = m.module)) AS BIGINT)
FROM (SELECT DISTINCT module FROM catalogue) m
