-- Decoded WKB equals the source geometry, with srid 2056 and kind set by the WKB type.
SELECT ogc_fid,
       CASE WHEN wkb_geometry IS NULL THEN NULL ELSE struct_pack(
           kind := CASE WHEN wkb_geometry.kind = 'Polygon' AND coalesce(len(wkb_geometry.polys), 0) <= 1 THEN 'Polygon' ELSE 'MultiPolygon' END,
           srid := CAST(2056 AS INTEGER),
           polys := coalesce(wkb_geometry.polys, CAST([] AS STRUCT(x DOUBLE, y DOUBLE)[][][]))) END AS wkb_geometry
FROM legacy_zone_areal
