-- Program activities created from 1 September to 10 October 2024, days inclusive.
SELECT program_id, created FROM program_activities
WHERE CAST(created AS DATE) BETWEEN DATE '2024-09-01' AND DATE '2024-10-10'
