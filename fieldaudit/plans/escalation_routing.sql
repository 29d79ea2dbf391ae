-- Supervisor to copy per finding owner, none for state-office or partner staff, central team if no supervisor.
WITH findings AS (
{monthly_corrections_findings}
), sup AS (
    SELECT trim(replace(replace(replace(unit, ' (County)', ''), ' (District)', ''), 'Unit ', '')) AS unit,
        min(lower(trim(email))) AS email
    FROM staff_roster WHERE roster = 'supervisor' GROUP BY 1
), so AS (SELECT DISTINCT lower(trim(email)) AS e FROM staff_roster WHERE roster = 'state_office' AND email IS NOT NULL),
pu AS (SELECT owner_email, min(coalesce(unit, '')) AS unit FROM findings GROUP BY owner_email)
SELECT owner_email,
    CASE WHEN owner_email IN (SELECT e FROM so) OR coalesce(ends_with(owner_email, '@cphp.example.org'), false) THEN NULL
         ELSE coalesce((SELECT email FROM sup WHERE sup.unit = pu.unit), 'central-team') END AS cc
FROM pu
