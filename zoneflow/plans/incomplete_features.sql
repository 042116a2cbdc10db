-- Existing zones and areals whose binding documents lack distinct titles or URLs.
WITH links AS (
    SELECT 'zone' AS family, schutzzone AS feature, rechtsvorschrift AS document FROM zone_document_link
    UNION ALL SELECT 'areal', areal, rechtsvorschrift FROM areal_document_link
), counts AS (
    SELECT l.family, l.feature, CAST(count(*) AS BIGINT) AS doc_count,
           CAST(count(DISTINCT d.offiziellertitel) AS BIGINT) AS title_count,
           CAST(count(DISTINCT d.textimweb) AS BIGINT) AS url_count
    FROM links AS l JOIN legal_document AS d ON d.t_id = l.document
    WHERE d.art <> 'Hinweis' AND l.feature IS NOT NULL
    GROUP BY l.family, l.feature
), feats AS (
    SELECT 'zone' AS typ, t_id, geometrie FROM protection_zone
    UNION ALL SELECT 'areal', t_id, geometrie FROM reserve_areal
)
SELECT f.typ, f.t_id, c.doc_count, c.title_count, c.url_count, f.geometrie
FROM feats AS f JOIN counts AS c ON c.family = f.typ AND c.feature = f.t_id
WHERE c.doc_count <> c.title_count OR c.doc_count <> c.url_count
