-- All rules under the shipped settings: document-association targets and multiplicity off.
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
UNION ALL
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
UNION ALL
SELECT 'protection_zone' AS table_name, CAST(c.t_id AS BIGINT) AS t_id, 'astatus' AS column_name, 'reference' AS rule, 'error' AS severity, CAST(c.astatus AS VARCHAR) AS value
FROM protection_zone AS c
WHERE c.astatus IS NOT NULL AND NOT EXISTS (SELECT 1 FROM legal_status AS p WHERE p.t_id = c.astatus)
UNION ALL
SELECT 'reserve_areal' AS table_name, CAST(c.t_id AS BIGINT) AS t_id, 'astatus' AS column_name, 'reference' AS rule, 'error' AS severity, CAST(c.astatus AS VARCHAR) AS value
FROM reserve_areal AS c
WHERE c.astatus IS NOT NULL AND NOT EXISTS (SELECT 1 FROM legal_status AS p WHERE p.t_id = c.astatus)
UNION ALL
SELECT 'zone_document_link' AS table_name, CAST(c.t_id AS BIGINT) AS t_id, 'schutzzone' AS column_name, 'reference' AS rule, 'error' AS severity, CAST(c.schutzzone AS VARCHAR) AS value
FROM zone_document_link AS c
WHERE c.schutzzone IS NOT NULL AND NOT EXISTS (SELECT 1 FROM protection_zone AS p WHERE p.t_id = c.schutzzone)
UNION ALL
SELECT 'areal_document_link' AS table_name, CAST(c.t_id AS BIGINT) AS t_id, 'areal' AS column_name, 'reference' AS rule, 'error' AS severity, CAST(c.areal AS VARCHAR) AS value
FROM areal_document_link AS c
WHERE c.areal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reserve_areal AS p WHERE p.t_id = c.areal)
UNION ALL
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
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'gemeinde' AS column_name, 'range' AS rule, 'error' AS severity, CAST(gemeinde AS VARCHAR) AS value
FROM legal_document
WHERE gemeinde IS NOT NULL AND (gemeinde < 1 OR gemeinde > 9999)
UNION ALL
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'textimweb' AS column_name, 'url' AS rule, 'warning' AS severity, CAST(textimweb AS VARCHAR) AS value
FROM legal_document
WHERE textimweb IS NOT NULL AND NOT starts_with(textimweb, 'http')
UNION ALL
SELECT 'protection_zone' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'kantonaletypbezeichnung' AS column_name, 'cantonal_type' AS rule, 'error' AS severity, CAST(kantonaletypbezeichnung AS VARCHAR) AS value
FROM protection_zone
WHERE NOT CASE WHEN coalesce(contains(typ, 'kantonal'), false)
               THEN contains(coalesce(kantonaletypbezeichnung, '_NULL_'), 'S3P')
               ELSE contains(coalesce(kantonaletypbezeichnung, '_NULL_'), '_NULL_') END
