-- Hand-typed coalition ids reduced to their first run of ASCII digits.
SELECT response_id, coalition_id, nullif(regexp_extract(coalition_id, '[0-9]+'), '') AS typed_id FROM survey_responses
