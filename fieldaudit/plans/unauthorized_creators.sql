-- Agency-domain creators of last month's sites who are not on the state-office allow-list.
SELECT DISTINCT created_by, created_by_email FROM sites
WHERE created >= TIMESTAMP '2024-09-01' AND created < TIMESTAMP '2024-10-01'
  AND (contains(lower(trim(created_by_email)), 'ext.example.edu') OR contains(lower(trim(created_by_email)), 'cphp.example.org'))
  AND lower(trim(created_by_email)) NOT IN (
      SELECT lower(trim(email)) FROM staff_roster WHERE roster = 'state_office' AND email IS NOT NULL)
