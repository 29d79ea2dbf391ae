-- Per staff member: six cross-module totals, agency and the zero-entries flag.
WITH staff AS (
    SELECT DISTINCT lower(trim(email)) AS email FROM staff_roster
    WHERE roster IN ('snap_ed', 'partner') AND name IS NOT NULL AND email IS NOT NULL
      AND trim(name) NOT IN ('N/A', 'NEW', 'OPEN')
), recs AS (
    SELECT 'Program Activities' AS module, program_id AS id, reported_by_email, created, modified, collaborators FROM program_activities
    UNION ALL SELECT 'Indirect Activities', activity_id, reported_by_email, created, modified, collaborators FROM indirect_activities
    UNION ALL SELECT 'Coalitions', coalition_id, reported_by_email, created, modified, collaborators FROM coalitions
    UNION ALL SELECT 'Partnerships', partnership_id, reported_by_email, created, modified, collaborators FROM partnerships
    UNION ALL SELECT 'PSE Site Activities', pse_id, reported_by_email, created, modified, collaborators FROM pse_activities
), ev AS (
    SELECT lower(trim(reported_by_email)) AS email, module, 'owner' AS role, created, modified FROM recs
    UNION ALL
    SELECT lower(trim(u.email)), r.module, 'collaborator', r.created, r.modified
    FROM (SELECT module, id, created, modified, unnest(list_distinct(collaborators)) AS name FROM recs) r
    JOIN users u ON u.is_active = 1 AND u.full_name = r.name
), grid AS (
    SELECT email, module, role FROM staff,
        (SELECT unnest(['Program Activities', 'Indirect Activities', 'Coalitions', 'Partnerships', 'PSE Site Activities']) AS module),
        (SELECT unnest(['owner', 'collaborator']) AS role)
), card AS (
SELECT g.email, g.module, g.role,
    count(CASE WHEN CAST(ev.created AS DATE) BETWEEN DATE '2024-09-01' AND DATE '2024-10-10' THEN 1 END) AS cw,
    count(CASE WHEN CAST(ev.modified AS DATE) BETWEEN DATE '2024-09-01' AND DATE '2024-10-10' THEN 1 END) AS mw,
    count(ev.email) AS ytd
FROM grid g LEFT JOIN ev ON ev.email = g.email AND ev.module = g.module AND ev.role = g.role
GROUP BY ALL
), t AS (
SELECT email,
    CAST(sum(CASE WHEN role = 'owner' THEN cw ELSE 0 END) AS BIGINT) AS owned_created,
    CAST(sum(CASE WHEN role = 'owner' THEN mw ELSE 0 END) AS BIGINT) AS owned_modified,
    CAST(sum(CASE WHEN role = 'owner' THEN ytd ELSE 0 END) AS BIGINT) AS owned_ytd,
    CAST(sum(CASE WHEN role = 'collaborator' THEN cw ELSE 0 END) AS BIGINT) AS collab_created,
    CAST(sum(CASE WHEN role = 'collaborator' THEN mw ELSE 0 END) AS BIGINT) AS collab_modified,
    CAST(sum(CASE WHEN role = 'collaborator' THEN ytd ELSE 0 END) AS BIGINT) AS collab_ytd
FROM card GROUP BY email
)
SELECT email,
    CASE WHEN email IN (SELECT lower(trim(email)) FROM staff_roster WHERE roster = 'partner' AND name IS NOT NULL
                        AND email IS NOT NULL AND trim(name) NOT IN ('N/A', 'NEW', 'OPEN')) THEN 'CPHP' ELSE 'Extension' END AS agency,
    owned_created, owned_modified, owned_ytd, collab_created, collab_modified, collab_ytd,
    owned_created = 0 AND owned_modified = 0 AND collab_created = 0 AND collab_modified = 0 AS zero_entries
FROM t
