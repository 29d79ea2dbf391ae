-- Deep, active in-scope coalitions with no matching survey response this quarter.
WITH co AS (
    SELECT * FROM coalitions WHERE program_area IN ('SNAP-Ed', 'Family Consumer Science')
      AND NOT coalesce(lower(coalition_name) LIKE '%test%', false)
), r AS (
    SELECT *, nullif(regexp_extract(coalition_id, '[0-9]+'), '') AS typed FROM survey_responses
    WHERE survey_quarter = 'Quarter 4 (July-September)' AND NOT coalesce(lower(program_name) LIKE '%test%', false)
)
SELECT coalition_id, reported_by_email FROM co
WHERE relationship_depth IN ('Coalition', 'Collaboration', 'Coordination') AND on_hiatus IS DISTINCT FROM 'Yes'
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.typed = CAST(co.coalition_id AS VARCHAR))
