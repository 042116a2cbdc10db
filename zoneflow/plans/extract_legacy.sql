-- Current legacy rows in the staging shape; empty geometry NULL, every polygon a multipolygon.
WITH z AS (
    SELECT 'zone_areal' AS source_table, ogc_fid, wkb_geometry, zone, CAST(NULL AS VARCHAR) AS typ, CAST(NULL AS VARCHAR) AS name,
           CAST(NULL AS DOUBLE) AS im_kanton, CAST(NULL AS INTEGER) AS erf_datum, CAST(NULL AS VARCHAR) AS erfasser,
           CAST(NULL AS INTEGER) AS symbol, rrbnr, rrb_date, new_date, archive_date, archive
    FROM legacy_zone_areal WHERE archive = 0
    UNION ALL
    SELECT 'inflow_sector', ogc_fid, wkb_geometry, NULL, typ, name, im_kanton, NULL, NULL, NULL, NULL, NULL, new_date, archive_date, archive
    FROM legacy_inflow_sector WHERE archive = 0
    UNION ALL
    SELECT 'protection_sector', ogc_fid, wkb_geometry, zone, NULL, NULL, NULL, erf_datum, erfasser, symbol, NULL, NULL, new_date, archive_date, archive
    FROM legacy_protection_sector WHERE archive = 0
)
SELECT source_table, ogc_fid,
       CASE WHEN wkb_geometry IS NULL OR wkb_geometry.polys IS NULL OR len(wkb_geometry.polys) = 0 THEN NULL
            ELSE struct_pack(kind := 'MultiPolygon', srid := wkb_geometry.srid, polys := wkb_geometry.polys) END AS wkb_geometry,
       zone, typ, name, im_kanton, erf_datum, erfasser, symbol, rrbnr, rrb_date, new_date, archive_date, archive
FROM z
