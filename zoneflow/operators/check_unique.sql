-- Rows sharing a value in a column that must be unique; NULL never duplicates.
SELECT 'legal_status' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'unique' AS rule, 'error' AS severity, CAST(t_id AS VARCHAR) AS value
FROM legal_status
WHERE t_id IN (SELECT t_id FROM legal_status WHERE t_id IS NOT NULL GROUP BY t_id HAVING count(*) > 1)
UNION ALL
SELECT 'protection_zone' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'unique' AS rule, 'error' AS severity, CAST(t_id AS VARCHAR) AS value
FROM protection_zone
WHERE t_id IN (SELECT t_id FROM protection_zone WHERE t_id IS NOT NULL GROUP BY t_id HAVING count(*) > 1)
UNION ALL
SELECT 'reserve_areal' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'unique' AS rule, 'error' AS severity, CAST(t_id AS VARCHAR) AS value
FROM reserve_areal
WHERE t_id IN (SELECT t_id FROM reserve_areal WHERE t_id IS NOT NULL GROUP BY t_id HAVING count(*) > 1)
UNION ALL
SELECT 'sector_area' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'unique' AS rule, 'error' AS severity, CAST(t_id AS VARCHAR) AS value
FROM sector_area
WHERE t_id IN (SELECT t_id FROM sector_area WHERE t_id IS NOT NULL GROUP BY t_id HAVING count(*) > 1)
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'unique' AS rule, 'error' AS severity, CAST(t_id AS VARCHAR) AS value
FROM legal_document
WHERE t_id IN (SELECT t_id FROM legal_document WHERE t_id IS NOT NULL GROUP BY t_id HAVING count(*) > 1)
UNION ALL
SELECT 'zone_document_link' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'unique' AS rule, 'error' AS severity, CAST(t_id AS VARCHAR) AS value
FROM zone_document_link
WHERE t_id IN (SELECT t_id FROM zone_document_link WHERE t_id IS NOT NULL GROUP BY t_id HAVING count(*) > 1)
UNION ALL
SELECT 'areal_document_link' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'unique' AS rule, 'error' AS severity, CAST(t_id AS VARCHAR) AS value
FROM areal_document_link
WHERE t_id IN (SELECT t_id FROM areal_document_link WHERE t_id IS NOT NULL GROUP BY t_id HAVING count(*) > 1)
UNION ALL
SELECT 'legacy_zone_areal' AS table_name, CAST(ogc_fid AS BIGINT) AS t_id, 'ogc_fid' AS column_name, 'unique' AS rule, 'error' AS severity, CAST(ogc_fid AS VARCHAR) AS value
FROM legacy_zone_areal
WHERE ogc_fid IN (SELECT ogc_fid FROM legacy_zone_areal WHERE ogc_fid IS NOT NULL GROUP BY ogc_fid HAVING count(*) > 1)
UNION ALL
SELECT 'legacy_inflow_sector' AS table_name, CAST(ogc_fid AS BIGINT) AS t_id, 'ogc_fid' AS column_name, 'unique' AS rule, 'error' AS severity, CAST(ogc_fid AS VARCHAR) AS value
FROM legacy_inflow_sector
WHERE ogc_fid IN (SELECT ogc_fid FROM legacy_inflow_sector WHERE ogc_fid IS NOT NULL GROUP BY ogc_fid HAVING count(*) > 1)
UNION ALL
SELECT 'legacy_protection_sector' AS table_name, CAST(ogc_fid AS BIGINT) AS t_id, 'ogc_fid' AS column_name, 'unique' AS rule, 'error' AS severity, CAST(ogc_fid AS VARCHAR) AS value
FROM legacy_protection_sector
WHERE ogc_fid IN (SELECT ogc_fid FROM legacy_protection_sector WHERE ogc_fid IS NOT NULL GROUP BY ogc_fid HAVING count(*) > 1)
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'textimweb' AS column_name, 'unique' AS rule, 'error' AS severity, CAST(textimweb AS VARCHAR) AS value
FROM legal_document
WHERE textimweb IN (SELECT textimweb FROM legal_document WHERE textimweb IS NOT NULL GROUP BY textimweb HAVING count(*) > 1)
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'offiziellertitel' AS column_name, 'unique' AS rule, 'warning' AS severity, CAST(offiziellertitel AS VARCHAR) AS value
FROM legal_document
WHERE offiziellertitel IN (SELECT offiziellertitel FROM legal_document WHERE offiziellertitel IS NOT NULL GROUP BY offiziellertitel HAVING count(*) > 1)
