-- Rows each migration step writes: sectors by part, one status per decree, three documents per status,
-- one feature per part and three links per feature.
WITH inflow AS (
    SELECT coalesce(sum(len(wkb_geometry.polys)), 0) AS n FROM legacy_inflow_sector WHERE archive = 0 AND im_kanton = 1.0
), protection AS (
    SELECT coalesce(sum(len(wkb_geometry.polys)), 0) AS n FROM legacy_protection_sector WHERE archive = 0
), kept AS (
    SELECT CASE WHEN zone = 'SARE' THEN 'areals' ELSE 'zones' END AS step,
           concat_ws('$', CAST(year(rrb_date) AS VARCHAR), CAST(rrbnr AS VARCHAR)) AS rrb_id, rrbnr, wkb_geometry
    FROM legacy_zone_areal WHERE archive = 0 AND zone IS NOT NULL
), fam AS (
    SELECT step, count(DISTINCT (rrb_id, rrbnr)) AS n_status, coalesce(sum(len(wkb_geometry.polys)), 0) AS n_parts
    FROM kept GROUP BY step
), steps(step) AS (VALUES ('zones'), ('areals'))
SELECT 'sectors' AS step, 'sector' AS target, CAST((SELECT n FROM inflow) + (SELECT n FROM protection) AS BIGINT) AS n_rows
UNION ALL SELECT s.step, 'status', CAST(coalesce(f.n_status, 0) AS BIGINT) FROM steps AS s LEFT JOIN fam AS f USING (step)
UNION ALL SELECT s.step, 'feature', CAST(coalesce(f.n_parts, 0) AS BIGINT) FROM steps AS s LEFT JOIN fam AS f USING (step)
UNION ALL SELECT s.step, 'document', CAST(3 * coalesce(f.n_status, 0) AS BIGINT) FROM steps AS s LEFT JOIN fam AS f USING (step)
UNION ALL SELECT s.step, 'link', CAST(3 * coalesce(f.n_parts, 0) AS BIGINT) FROM steps AS s LEFT JOIN fam AS f USING (step)
