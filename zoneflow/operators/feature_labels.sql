-- Display labels of zones, areals and sectors.
SELECT 'protection_zone' AS table_name, t_id, typ || ' (ID: ' || CAST(t_id AS VARCHAR) || ')' AS label FROM protection_zone
UNION ALL SELECT 'reserve_areal', t_id, CAST(t_id AS VARCHAR) FROM reserve_areal
UNION ALL SELECT 'sector_area', t_id, typ || ' (id: ' || CAST(t_id AS VARCHAR) || ')' FROM sector_area
