-- Positions in each editing list's default order; NULL keys last, ties by t_id.
SELECT 'legal_document' AS table_name, t_id, CAST(row_number() OVER (ORDER BY publiziertab ASC NULLS LAST, t_id) AS BIGINT) AS position FROM legal_document
UNION ALL SELECT 'sector_area', t_id, CAST(row_number() OVER (ORDER BY bemerkungen_lang ASC NULLS LAST, t_id) AS BIGINT) FROM sector_area
UNION ALL SELECT 'protection_zone', t_id, CAST(row_number() OVER (ORDER BY t_id) AS BIGINT) FROM protection_zone
UNION ALL SELECT 'legal_status', t_id, CAST(row_number() OVER (ORDER BY rechtskraftdatum ASC NULLS LAST, t_id) AS BIGINT) FROM legal_status
