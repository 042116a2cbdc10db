-- Features whose box meets the window x 2490000..2500000, y 1075000..1085000 (closed).
WITH f AS (
    SELECT 'protection_zone' AS table_name, t_id, geometrie FROM protection_zone
    UNION ALL SELECT 'reserve_areal', t_id, geometrie FROM reserve_areal
    UNION ALL SELECT 'sector_area', t_id, geometrie FROM sector_area
), b AS (
    SELECT table_name, t_id,
           list_min(list_transform(flatten(flatten(geometrie.polys)), lambda p: p.x)) AS xmin,
           list_min(list_transform(flatten(flatten(geometrie.polys)), lambda p: p.y)) AS ymin,
           list_max(list_transform(flatten(flatten(geometrie.polys)), lambda p: p.x)) AS xmax,
           list_max(list_transform(flatten(flatten(geometrie.polys)), lambda p: p.y)) AS ymax
    FROM f
)
SELECT * FROM b WHERE xmin <= 2500000 AND xmax >= 2490000 AND ymin <= 1085000 AND ymax >= 1075000
