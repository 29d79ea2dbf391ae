-- Partnerships kept for auditing by area or by staff owner.
WITH staff AS (
    SELECT lower(trim(email)) AS e FROM staff_roster WHERE roster <> 'supervisor' AND email IS NOT NULL
    UNION SELECT lower(trim(netid) || '@ext.example.edu') FROM staff_roster WHERE roster = 'former' AND netid IS NOT NULL
)
SELECT partnership_id, CASE WHEN coalesce(program_area = 'SNAP-Ed', false) THEN 'area' ELSE 'owner' END AS reason
FROM partnerships
WHERE coalesce(program_area = 'SNAP-Ed', false) OR lower(trim(reported_by_email)) IN (SELECT e FROM staff)
