-- Unit labels stripped of decorations; known county names become their unit.
WITH s AS (SELECT partnership_id, partnership_unit,
        replace(replace(replace(partnership_unit, ' (County)', ''), ' (District)', ''), 'Unit ', '') AS st
    FROM partnerships)
SELECT partnership_id, partnership_unit,
    CASE WHEN st IN (SELECT county FROM county_units) AND st NOT IN (SELECT unit FROM county_units)
        THEN (SELECT min(unit) FROM county_units c WHERE c.county = s.st) ELSE st END AS unit
FROM s
