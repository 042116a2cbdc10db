-- Per decree label, every document linked to a zone that a decree document of that label covers.
WITH decree_zones AS (
    SELECT DISTINCT concat_ws('/', CAST(year(d.publiziertab) AS VARCHAR), d.offiziellenr) AS rrb_nr, l.schutzzone AS zone
    FROM zone_document_link AS l JOIN legal_document AS d ON d.t_id = l.rechtsvorschrift
    WHERE d.titel = 'Regierungsratsbeschluss'
), pairs AS (
    SELECT DISTINCT z.rrb_nr, l.rechtsvorschrift AS document
    FROM decree_zones AS z JOIN zone_document_link AS l ON l.schutzzone = z.zone
)
SELECT p.rrb_nr, d.titel, d.textimweb, d.offiziellertitel, d.publiziertab, d.offiziellenr, d.art, d.rechtsstatus
FROM pairs AS p JOIN legal_document AS d ON d.t_id = p.document
ORDER BY p.rrb_nr ASC NULLS LAST, d.titel ASC NULLS LAST
