-- Required model columns holding NULL, one row per row and column.
SELECT 'legal_status' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM legal_status WHERE t_id IS NULL
UNION ALL
SELECT 'legal_status' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'rechtsstatus' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM legal_status WHERE rechtsstatus IS NULL
UNION ALL
SELECT 'legal_status' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'rechtskraftdatum' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM legal_status WHERE rechtskraftdatum IS NULL
UNION ALL
SELECT 'protection_zone' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM protection_zone WHERE t_id IS NULL
UNION ALL
SELECT 'protection_zone' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'typ' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM protection_zone WHERE typ IS NULL
UNION ALL
SELECT 'protection_zone' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'istaltrechtlich' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM protection_zone WHERE istaltrechtlich IS NULL
UNION ALL
SELECT 'protection_zone' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'astatus' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM protection_zone WHERE astatus IS NULL
UNION ALL
SELECT 'protection_zone' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'bemerkungen_lang' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM protection_zone WHERE bemerkungen_lang IS NULL
UNION ALL
SELECT 'reserve_areal' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM reserve_areal WHERE t_id IS NULL
UNION ALL
SELECT 'reserve_areal' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'typ' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM reserve_areal WHERE typ IS NULL
UNION ALL
SELECT 'reserve_areal' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'istaltrechtlich' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM reserve_areal WHERE istaltrechtlich IS NULL
UNION ALL
SELECT 'reserve_areal' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'astatus' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM reserve_areal WHERE astatus IS NULL
UNION ALL
SELECT 'sector_area' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM sector_area WHERE t_id IS NULL
UNION ALL
SELECT 'sector_area' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'typ' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM sector_area WHERE typ IS NULL
UNION ALL
SELECT 'sector_area' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'bemerkungen_lang' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM sector_area WHERE bemerkungen_lang IS NULL
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM legal_document WHERE t_id IS NULL
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'art' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM legal_document WHERE art IS NULL
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'titel' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM legal_document WHERE titel IS NULL
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'publiziertab' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM legal_document WHERE publiziertab IS NULL
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'rechtsstatus' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM legal_document WHERE rechtsstatus IS NULL
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'textimweb' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM legal_document WHERE textimweb IS NULL
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'offiziellertitel' AS column_name, 'not_null' AS rule, 'warning' AS severity, CAST(NULL AS VARCHAR) AS value
FROM legal_document WHERE offiziellertitel IS NULL
UNION ALL
SELECT 'zone_document_link' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM zone_document_link WHERE t_id IS NULL
UNION ALL
SELECT 'zone_document_link' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'rechtsvorschrift' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM zone_document_link WHERE rechtsvorschrift IS NULL
UNION ALL
SELECT 'zone_document_link' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'schutzzone' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM zone_document_link WHERE schutzzone IS NULL
UNION ALL
SELECT 'areal_document_link' AS table_name, CAST(t_id AS BIGINT) AS t_id, 't_id' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM areal_document_link WHERE t_id IS NULL
UNION ALL
SELECT 'areal_document_link' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'rechtsvorschrift' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM areal_document_link WHERE rechtsvorschrift IS NULL
UNION ALL
SELECT 'areal_document_link' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'areal' AS column_name, 'not_null' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value
FROM areal_document_link WHERE areal IS NULL
