-- Per partnership: PSE activities sharing its site id, null matching null.
SELECT p.partnership_id, CAST(count(x.pse_id) AS BIGINT) AS pse_count,
    CAST(CASE WHEN count(x.pse_id) > 0 THEN 1 ELSE 0 END AS INT) AS has_pse
FROM partnerships p LEFT JOIN pse_activities x ON p.site_id IS NOT DISTINCT FROM x.site_id
GROUP BY p.partnership_id
