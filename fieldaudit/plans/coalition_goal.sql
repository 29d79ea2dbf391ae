-- Year-to-date coalitions and member entries under the collaboration goal.
WITH co AS (SELECT *, CASE WHEN created >= DATE '2023-10-01' AND created < DATE '2024-01-11' THEN 1 WHEN created >= DATE '2024-01-11' AND created < DATE '2024-04-11' THEN 2 WHEN created >= DATE '2024-04-11' AND created < DATE '2024-07-11' THEN 3 WHEN created >= DATE '2024-07-11' AND created < DATE '2024-10-18' THEN 4 END AS q FROM coalitions
    WHERE coalesce(program_area = 'SNAP-Ed', false) AND NOT coalesce(lower(coalition_name) LIKE '%test%', false)),
y AS (SELECT qs.quarter, co.* FROM co JOIN (SELECT unnest(range(1, 5)) AS quarter) qs ON co.q <= qs.quarter)
SELECT CAST(quarter AS INT) AS quarter, 'create_community_collaborations' AS goal,
    CAST(count(DISTINCT coalition_id) AS BIGINT) AS coalitions,
    CAST((SELECT count(*) FROM (SELECT DISTINCT coalition_id, x.member_id FROM (SELECT coalition_id, unnest(members) AS x FROM y y2 WHERE y2.quarter = y.quarter))) AS BIGINT) AS members
FROM y GROUP BY quarter
