-- Unit to supervising regional educator.
SELECT DISTINCT
    trim(replace(replace(replace(unit, ' (County)', ''), ' (District)', ''), 'Unit ', '')) AS unit,
    trim(string_split(replace(name, ', Interim', ''), ',')[2]) || ' ' || trim(string_split(replace(name, ', Interim', ''), ',')[1]) AS full_name,
    lower(trim(email)) AS email
FROM staff_roster WHERE roster = 'supervisor'
