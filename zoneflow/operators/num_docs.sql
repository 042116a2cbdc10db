-- Link rows per zone, every link counted; 0 without links.
SELECT z.t_id, CAST(count(l.t_id) AS BIGINT) AS num_docs
FROM protection_zone AS z LEFT JOIN zone_document_link AS l ON l.schutzzone = z.t_id
GROUP BY z.t_id
