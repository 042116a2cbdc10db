-- Non-NULL foreign keys that match no parent key.
SELECT 'protection_zone' AS table_name, CAST(c.t_id AS BIGINT) AS t_id, 'astatus' AS column_name, 'reference' AS rule, 'error' AS severity, CAST(c.astatus AS VARCHAR) AS value
FROM protection_zone AS c
WHERE c.astatus IS NOT NULL AND NOT EXISTS (SELECT 1 FROM legal_status AS p WHERE p.t_id = c.astatus)
UNION ALL
SELECT 'reserve_areal' AS table_name, CAST(c.t_id AS BIGINT) AS t_id, 'astatus' AS column_name, 'reference' AS rule, 'error' AS severity, CAST(c.astatus AS VARCHAR) AS value
FROM reserve_areal AS c
WHERE c.astatus IS NOT NULL AND NOT EXISTS (SELECT 1 FROM legal_status AS p WHERE p.t_id = c.astatus)
UNION ALL
SELECT 'zone_document_link' AS table_name, CAST(c.t_id AS BIGINT) AS t_id, 'rechtsvorschrift' AS column_name, 'reference' AS rule, 'error' AS severity, CAST(c.rechtsvorschrift AS VARCHAR) AS value
FROM zone_document_link AS c
WHERE c.rechtsvorschrift IS NOT NULL AND NOT EXISTS (SELECT 1 FROM legal_document AS p WHERE p.t_id = c.rechtsvorschrift)
UNION ALL
SELECT 'areal_document_link' AS table_name, CAST(c.t_id AS BIGINT) AS t_id, 'rechtsvorschrift' AS column_name, 'reference' AS rule, 'error' AS severity, CAST(c.rechtsvorschrift AS VARCHAR) AS value
FROM areal_document_link AS c
WHERE c.rechtsvorschrift IS NOT NULL AND NOT EXISTS (SELECT 1 FROM legal_document AS p WHERE p.t_id = c.rechtsvorschrift)
UNION ALL
SELECT 'zone_document_link' AS table_name, CAST(c.t_id AS BIGINT) AS t_id, 'schutzzone' AS column_name, 'reference' AS rule, 'error' AS severity, CAST(c.schutzzone AS VARCHAR) AS value
FROM zone_document_link AS c
WHERE c.schutzzone IS NOT NULL AND NOT EXISTS (SELECT 1 FROM protection_zone AS p WHERE p.t_id = c.schutzzone)
UNION ALL
SELECT 'areal_document_link' AS table_name, CAST(c.t_id AS BIGINT) AS t_id, 'areal' AS column_name, 'reference' AS rule, 'error' AS severity, CAST(c.areal AS VARCHAR) AS value
FROM areal_document_link AS c
WHERE c.areal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reserve_areal AS p WHERE p.t_id = c.areal)
