-- Per feature: binding link rows, distinct titles, distinct URLs.
WITH links AS (
    SELECT 'zone' AS family, schutzzone AS feature, rechtsvorschrift AS document FROM zone_document_link
    UNION ALL SELECT 'areal', areal, rechtsvorschrift FROM areal_document_link
)
SELECT l.family, l.feature, CAST(count(*) AS BIGINT) AS doc_count,
       CAST(count(DISTINCT d.offiziellertitel) AS BIGINT) AS title_count,
       CAST(count(DISTINCT d.textimweb) AS BIGINT) AS url_count
FROM links AS l JOIN legal_document AS d ON d.t_id = l.document
WHERE d.art <> 'Hinweis' AND l.feature IS NOT NULL
GROUP BY l.family, l.feature
