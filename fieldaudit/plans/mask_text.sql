-- Free-text comments replaced by table name, row id and column title on every row.
SELECT program_id, 'Program Activities ' || CAST(program_id AS VARCHAR) || ' Comments' AS comments FROM program_activities
