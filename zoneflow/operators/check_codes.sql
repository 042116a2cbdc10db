-- Non-NULL coded values that are no code of their list (exact comparison).
SELECT 'protection_zone' AS table_name, CAST(t.t_id AS BIGINT) AS t_id, 'typ' AS column_name, 'code' AS rule, 'error' AS severity, CAST(t.typ AS VARCHAR) AS value
FROM protection_zone AS t
WHERE t.typ IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_list AS k WHERE k.liste = 'zone_type' AND k.ilicode = t.typ)
UNION ALL
SELECT 'reserve_areal' AS table_name, CAST(t.t_id AS BIGINT) AS t_id, 'typ' AS column_name, 'code' AS rule, 'error' AS severity, CAST(t.typ AS VARCHAR) AS value
FROM reserve_areal AS t
WHERE t.typ IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_list AS k WHERE k.liste = 'areal_type' AND k.ilicode = t.typ)
UNION ALL
SELECT 'sector_area' AS table_name, CAST(t.t_id AS BIGINT) AS t_id, 'typ' AS column_name, 'code' AS rule, 'error' AS severity, CAST(t.typ AS VARCHAR) AS value
FROM sector_area AS t
WHERE t.typ IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_list AS k WHERE k.liste = 'sector_type' AND k.ilicode = t.typ)
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t.t_id AS BIGINT) AS t_id, 'art' AS column_name, 'code' AS rule, 'error' AS severity, CAST(t.art AS VARCHAR) AS value
FROM legal_document AS t
WHERE t.art IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_list AS k WHERE k.liste = 'document_kind' AND k.ilicode = t.art)
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t.t_id AS BIGINT) AS t_id, 'titel' AS column_name, 'code' AS rule, 'error' AS severity, CAST(t.titel AS VARCHAR) AS value
FROM legal_document AS t
WHERE t.titel IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_list AS k WHERE k.liste = 'document_title' AND k.ilicode = t.titel)
UNION ALL
SELECT 'legal_status' AS table_name, CAST(t.t_id AS BIGINT) AS t_id, 'rechtsstatus' AS column_name, 'code' AS rule, 'error' AS severity, CAST(t.rechtsstatus AS VARCHAR) AS value
FROM legal_status AS t
WHERE t.rechtsstatus IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_list AS k WHERE k.liste = 'legal_status' AND k.ilicode = t.rechtsstatus)
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t.t_id AS BIGINT) AS t_id, 'rechtsstatus' AS column_name, 'code' AS rule, 'error' AS severity, CAST(t.rechtsstatus AS VARCHAR) AS value
FROM legal_document AS t
WHERE t.rechtsstatus IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_list AS k WHERE k.liste = 'legal_status' AND k.ilicode = t.rechtsstatus)
