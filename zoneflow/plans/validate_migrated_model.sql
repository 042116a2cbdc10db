-- Violations per rule of a freshly migrated model.  On a fresh model only these rules can fire:
-- missing document titles and URLs (migration leaves them NULL), codes missing from their lists
-- (unmapped legacy codes become an error text) and repeated keys in the legacy tables.
WITH kept AS (
    SELECT *, concat_ws('$', CAST(year(rrb_date) AS VARCHAR), CAST(rrbnr AS VARCHAR)) AS rrb_id
    FROM legacy_zone_areal WHERE archive = 0 AND zone IS NOT NULL
), zone_parts AS (
    SELECT CASE trim(zone) WHEN 'GZ1' THEN 'S1' WHEN 'GZ2' THEN 'S2' WHEN 'GZ2B' THEN 'S2' WHEN 'GZ3' THEN 'S3'
                ELSE 'Umbauproblem: Nicht behandelte Codierung von Attibut [zone]' END AS typ,
           coalesce(len(wkb_geometry.polys), 0) AS n
    FROM kept WHERE zone <> 'SARE'
), areal_parts AS (
    SELECT 'Areal' AS typ, coalesce(len(wkb_geometry.polys), 0) AS n FROM kept WHERE zone = 'SARE'
), sector_parts AS (
    SELECT CASE trim(typ) WHEN 'Zo' THEN 'Zo' WHEN 'Zu' THEN 'Zu'
                ELSE 'Umbauproblem: Nicht behandelte Codierung von Attibut [typ]' END AS typ,
           coalesce(len(wkb_geometry.polys), 0) AS n
    FROM legacy_inflow_sector WHERE archive = 0 AND im_kanton = 1.0
    UNION ALL
    SELECT CASE trim(zone) WHEN 'B' THEN 'UB' WHEN 'O' THEN 'Ao' WHEN 'U' THEN 'Au'
                ELSE 'Umbauproblem: Nicht behandelte Codierung von Attibut [zone]' END,
           coalesce(len(wkb_geometry.polys), 0)
    FROM legacy_protection_sector WHERE archive = 0
), statuses AS (
    SELECT count(DISTINCT CASE WHEN zone = 'SARE' THEN 'a' ELSE 'z' END || '|' || rrb_id) AS n FROM kept
), documents(art, titel) AS (
    VALUES ('Rechtsvorschrift', 'Regierungsratsbeschluss'), ('Rechtsvorschrift', 'Schutzzonenreglement'),
           ('Hinweis', 'Schutzzonenplan')
), coded(liste, ilicode) AS (
    SELECT DISTINCT liste, ilicode FROM code_list
), found AS (
    SELECT 'legal_document' AS table_name, 'textimweb' AS column_name, 'not_null' AS rule, 'error' AS severity,
           3 * (SELECT n FROM statuses) AS n
    UNION ALL
    SELECT 'legal_document', 'offiziellertitel', 'not_null', 'warning', 3 * (SELECT n FROM statuses)
    UNION ALL
    SELECT 'protection_zone', 'typ', 'code', 'error', sum(n) FROM zone_parts
    WHERE typ NOT IN (SELECT ilicode FROM coded WHERE liste = 'zone_type')
    UNION ALL
    SELECT 'reserve_areal', 'typ', 'code', 'error', sum(n) FROM areal_parts
    WHERE typ NOT IN (SELECT ilicode FROM coded WHERE liste = 'areal_type')
    UNION ALL
    SELECT 'sector_area', 'typ', 'code', 'error', sum(n) FROM sector_parts
    WHERE typ NOT IN (SELECT ilicode FROM coded WHERE liste = 'sector_type')
    UNION ALL
    SELECT 'legal_status', 'rechtsstatus', 'code', 'error', (SELECT n FROM statuses)
    WHERE 'inKraft' NOT IN (SELECT ilicode FROM coded WHERE liste = 'legal_status')
    UNION ALL
    SELECT 'legal_document', 'rechtsstatus', 'code', 'error', 3 * (SELECT n FROM statuses)
    WHERE 'inKraft' NOT IN (SELECT ilicode FROM coded WHERE liste = 'legal_status')
    UNION ALL
    SELECT 'legal_document', 'art', 'code', 'error', count(*) * (SELECT n FROM statuses) FROM documents
    WHERE art NOT IN (SELECT ilicode FROM coded WHERE liste = 'document_kind')
    UNION ALL
    SELECT 'legal_document', 'titel', 'code', 'error', count(*) * (SELECT n FROM statuses) FROM documents
    WHERE titel NOT IN (SELECT ilicode FROM coded WHERE liste = 'document_title')
    UNION ALL
    SELECT 'legacy_zone_areal', 'ogc_fid', 'unique', 'error', count(*) FROM legacy_zone_areal
    WHERE ogc_fid IN (SELECT ogc_fid FROM legacy_zone_areal GROUP BY ogc_fid HAVING count(*) > 1)
    UNION ALL
    SELECT 'legacy_inflow_sector', 'ogc_fid', 'unique', 'error', count(*) FROM legacy_inflow_sector
    WHERE ogc_fid IN (SELECT ogc_fid FROM legacy_inflow_sector GROUP BY ogc_fid HAVING count(*) > 1)
    UNION ALL
    SELECT 'legacy_protection_sector', 'ogc_fid', 'unique', 'error', count(*) FROM legacy_protection_sector
    WHERE ogc_fid IN (SELECT ogc_fid FROM legacy_protection_sector GROUP BY ogc_fid HAVING count(*) > 1)
)
SELECT table_name, column_name, rule, severity, CAST(n AS BIGINT) AS n FROM found WHERE n > 0
