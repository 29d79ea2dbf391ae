-- This quarter's responses whose typed coalition id names no in-scope coalition.
WITH co AS (
    SELECT * FROM coalitions WHERE program_area IN ('SNAP-Ed', 'Family Consumer Science')
      AND NOT coalesce(lower(coalition_name) LIKE '%test%', false)
), r AS (
    SELECT *, nullif(regexp_extract(coalition_id, '[0-9]+'), '') AS typed FROM survey_responses
    WHERE survey_quarter = 'Quarter 4 (July-September)' AND NOT coalesce(lower(program_name) LIKE '%test%', false)
)
SELECT response_id, program_id, typed AS typed_coalition_id FROM r
WHERE typed IS NULL OR typed NOT IN (SELECT CAST(coalition_id AS VARCHAR) FROM co)
