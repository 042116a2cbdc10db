-- Zones and areals that no link row names.
SELECT 'protection_zone' AS table_name, CAST(z.t_id AS BIGINT) AS t_id, 'documents' AS column_name, 'multiplicity' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM protection_zone AS z
WHERE NOT EXISTS (SELECT 1 FROM zone_document_link AS l WHERE l.schutzzone = z.t_id)
UNION ALL
SELECT 'reserve_areal' AS table_name, CAST(a.t_id AS BIGINT) AS t_id, 'documents' AS column_name, 'multiplicity' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM reserve_areal AS a
WHERE NOT EXISTS (SELECT 1 FROM areal_document_link AS l WHERE l.areal = a.t_id)
