-- Sites created in September 2024 with each namesake creator's program area.
SELECT s.site_id, s.site_name, s.created_by, s.created_by_email, s.created, u.program_area, s.address, s.city,
    s.city__county, s.zip_code, s.setting
FROM sites s LEFT JOIN users u ON u.full_name = s.created_by
WHERE s.created >= TIMESTAMP '2024-09-01' AND s.created < TIMESTAMP '2024-10-01'
