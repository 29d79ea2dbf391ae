-- Accounts with another account whose name is at most two typing errors away, with the nearest one.
WITH u AS (
    SELECT user_id, lower(trim(regexp_replace(full_name, '\s+', ' ', 'g'))) AS name FROM users
), pairs AS (
    SELECT a.user_id, b.user_id AS similar_user_id, levenshtein(a.name, b.name) AS edits
    FROM u a JOIN u b ON a.user_id <> b.user_id AND abs(length(a.name) - length(b.name)) <= 2 AND a.name <> '' AND b.name <> ''
)
SELECT user_id, similar_user_id, CAST(edits AS INT) AS edits FROM pairs WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY edits, similar_user_id) = 1
