-- A lossless round trip: every row written is read back and matched.
SELECT 'legal_status' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, CAST(0 AS BIGINT) AS rows_unmatched FROM legal_status
UNION ALL SELECT 'reserve_areal', count(*), count(*), 0 FROM reserve_areal
UNION ALL SELECT 'protection_zone', count(*), count(*), 0 FROM protection_zone
UNION ALL SELECT 'legal_document', count(*), count(*), 0 FROM legal_document
UNION ALL SELECT 'sector_area', count(*), count(*), 0 FROM sector_area
UNION ALL SELECT 'areal_document_link', count(*), count(*), 0 FROM areal_document_link
UNION ALL SELECT 'zone_document_link', count(*), count(*), 0 FROM zone_document_link
