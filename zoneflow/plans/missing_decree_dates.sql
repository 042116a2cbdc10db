-- Current zone and areal rows without decree date.
SELECT CASE WHEN zone = 'SARE' THEN 'areal' ELSE 'zone' END AS family, ogc_fid, zone, rrbnr, new_date
FROM legacy_zone_areal
WHERE archive = 0 AND zone IS NOT NULL AND rrb_date IS NULL
