-- Every coded value with the label of its code-list entry (exact match, inactive entries included).
WITH labels AS (
    SELECT liste, ilicode, max(dispname) AS dispname FROM code_list GROUP BY liste, ilicode
), coded AS (
    SELECT 'protection_zone' AS table_name, t_id, 'typ' AS column_name, typ AS code, 'zone_type' AS liste FROM protection_zone
    UNION ALL SELECT 'reserve_areal', t_id, 'typ', typ, 'areal_type' FROM reserve_areal
    UNION ALL SELECT 'sector_area', t_id, 'typ', typ, 'sector_type' FROM sector_area
    UNION ALL SELECT 'legal_document', t_id, 'art', art, 'document_kind' FROM legal_document
    UNION ALL SELECT 'legal_document', t_id, 'titel', titel, 'document_title' FROM legal_document
    UNION ALL SELECT 'legal_status', t_id, 'rechtsstatus', rechtsstatus, 'legal_status' FROM legal_status
    UNION ALL SELECT 'legal_document', t_id, 'rechtsstatus', rechtsstatus, 'legal_status' FROM legal_document
)
SELECT c.table_name, c.t_id, c.column_name, c.code, l.dispname
FROM coded AS c LEFT JOIN labels AS l ON l.liste = c.liste AND l.ilicode = c.code
