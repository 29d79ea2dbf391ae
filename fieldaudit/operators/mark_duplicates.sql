-- Indirect activities whose (owner email, type) pair repeats, nulls equal.
SELECT activity_id, n > 1 AS is_duplicate, CAST(n AS BIGINT) AS group_size
FROM (SELECT activity_id, count(*) OVER (PARTITION BY reported_by_email, type) AS n FROM indirect_activities)
