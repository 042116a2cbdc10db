-- The largest key over the seven model tables plus one.
SELECT CAST(max(m) + 1 AS BIGINT) AS next_id FROM (
    SELECT max(t_id) AS m FROM legal_status UNION ALL SELECT max(t_id) FROM reserve_areal
    UNION ALL SELECT max(t_id) FROM protection_zone UNION ALL SELECT max(t_id) FROM legal_document
    UNION ALL SELECT max(t_id) FROM sector_area UNION ALL SELECT max(t_id) FROM areal_document_link
    UNION ALL SELECT max(t_id) FROM zone_document_link
)
