-- Feature count and bounding box of every geometry table.
WITH g AS (
    SELECT 'legacy_zone_areal' AS table_name, wkb_geometry AS g FROM legacy_zone_areal
    UNION ALL SELECT 'legacy_inflow_sector', wkb_geometry FROM legacy_inflow_sector
    UNION ALL SELECT 'legacy_protection_sector', wkb_geometry FROM legacy_protection_sector
    UNION ALL SELECT 'protection_zone', geometrie FROM protection_zone
    UNION ALL SELECT 'reserve_areal', geometrie FROM reserve_areal
    UNION ALL SELECT 'sector_area', geometrie FROM sector_area
    UNION ALL SELECT 'municipality', geometrie FROM municipality
), v AS (
    SELECT table_name, g, flatten(flatten(g.polys)) AS pts FROM g
)
SELECT table_name,
       CAST(count(*) FILTER (WHERE g IS NOT NULL AND len(g.polys) > 0) AS BIGINT) AS n_features,
       min(list_min(list_transform(pts, lambda p: p.x))) AS xmin,
       min(list_min(list_transform(pts, lambda p: p.y))) AS ymin,
       max(list_max(list_transform(pts, lambda p: p.x))) AS xmax,
       max(list_max(list_transform(pts, lambda p: p.y))) AS ymax
FROM v GROUP BY table_name
