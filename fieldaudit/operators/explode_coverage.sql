-- Units each active user covers.
WITH u AS (SELECT user_id, unit, list_transform(string_split(viewable_units, ', '), lambda p: trim(p)) AS parts
           FROM users WHERE is_active = 1)
SELECT DISTINCT user_id, p AS unit FROM (SELECT user_id, unnest(parts) AS p FROM u WHERE len(parts) > 1)
UNION
SELECT DISTINCT user_id, unit FROM u WHERE coalesce(len(parts), 0) <= 1 AND unit IS NOT NULL
