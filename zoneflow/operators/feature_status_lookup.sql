-- Zones and areals with the legal status their astatus names.
WITH f AS (
    SELECT 'zone' AS typ, t_id, astatus FROM protection_zone
    UNION ALL SELECT 'areal', t_id, astatus FROM reserve_areal
)
SELECT f.typ, f.t_id, f.astatus, s.t_id IS NOT NULL AS status_found, s.rechtsstatus, s.rechtskraftdatum
FROM f LEFT JOIN legal_status AS s ON s.t_id = f.astatus
