-- Link rows whose document exists, with the document's fields.
WITH links AS (
    SELECT 'zone' AS family, t_id AS link_id, schutzzone AS feature, rechtsvorschrift AS document FROM zone_document_link
    UNION ALL SELECT 'areal', t_id, areal, rechtsvorschrift FROM areal_document_link
)
SELECT l.family, l.link_id, l.feature, l.document, d.art, d.titel, d.offiziellertitel, d.offiziellenr, d.publiziertab, d.textimweb
FROM links AS l JOIN legal_document AS d ON d.t_id = l.document
