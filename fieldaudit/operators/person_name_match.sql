-- Coalition members whose name looks like a person's.
WITH lex AS (SELECT DISTINCT split_part(full_name, ' ', 1) AS w FROM users
             WHERE full_name IS NOT NULL AND split_part(full_name, ' ', 1) <> ''),
m AS (SELECT coalition_id, x.member_id AS member_id, x.name AS name FROM (SELECT coalition_id, unnest(members) AS x FROM coalitions))
SELECT coalition_id, member_id,
    coalesce(length(name) - length(replace(name, ' ', '')) = 1
      AND EXISTS (SELECT 1 FROM lex WHERE ends_with(split_part(m.name, ' ', 1), lex.w))
      AND NOT (name LIKE '%University%' OR name LIKE '%Hospital%' OR name LIKE '%YMCA%' OR name LIKE '%Center%'
               OR name LIKE '%County%' OR name LIKE '%Elementary%' OR name LIKE '%Foundation%' OR name LIKE '%Church%'
               OR name LIKE '%Club%' OR name LIKE '%Daycare%' OR name LIKE '%Housing%' OR name LIKE '%SNAP-Ed%'), false) AS is_person
FROM m
