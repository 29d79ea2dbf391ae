-- Distinct current staff with email and 'Last, First' split into name forms.
WITH r AS (
    SELECT * FROM staff_roster
    WHERE roster IN ('snap_ed', 'project', 'state_office', 'partner') AND email IS NOT NULL
      AND (roster = 'partner' OR name IS NOT NULL)
      AND NOT coalesce(trim(name) IN ('N/A', 'NEW', 'OPEN'), false)
), p AS (
    SELECT lower(trim(email)) AS email, trim(string_split(name, ',')[2]) AS first_name, trim(string_split(name, ',')[1]) AS last_name
    FROM r
)
SELECT DISTINCT email, first_name, last_name, first_name || ' ' || last_name AS full_name FROM p
