-- Three documents per zone-family decree that has at least one polygon part, as migration creates them.
WITH kept AS (
    SELECT *, concat_ws('$', CAST(year(rrb_date) AS VARCHAR), CAST(rrbnr AS VARCHAR)) AS rrb_id
    FROM legacy_zone_areal WHERE archive = 0 AND zone <> 'SARE'
), decrees AS (
    SELECT rrb_id, rrbnr, max(rrb_date) AS d FROM kept GROUP BY rrb_id, rrbnr
), with_parts AS (
    SELECT DISTINCT rrb_id FROM kept WHERE len(wkb_geometry.polys) > 0
), kinds(kind, art, titel) AS (
    VALUES (1, 'Rechtsvorschrift', 'Regierungsratsbeschluss'),
           (2, 'Rechtsvorschrift', 'Schutzzonenreglement'),
           (3, 'Hinweis', 'Schutzzonenplan')
)
SELECT concat_ws('/', CAST(year(d) AS VARCHAR), CAST(rrbnr AS VARCHAR)) AS rrb_nr, k.titel,
       CAST(NULL AS VARCHAR) AS textimweb, CAST(NULL AS VARCHAR) AS offiziellertitel, d AS publiziertab,
       CASE WHEN k.kind = 1 THEN CAST(rrbnr AS VARCHAR) END AS offiziellenr, k.art, 'inKraft' AS rechtsstatus
FROM decrees JOIN with_parts USING (rrb_id), kinds AS k
ORDER BY rrb_nr ASC NULLS LAST, k.titel ASC NULLS LAST
