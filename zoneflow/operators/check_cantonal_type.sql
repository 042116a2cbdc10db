-- Cantonal zones without an S3P type name, other zones with one.
SELECT 'protection_zone' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'kantonaletypbezeichnung' AS column_name, 'cantonal_type' AS rule, 'error' AS severity, CAST(kantonaletypbezeichnung AS VARCHAR) AS value
FROM protection_zone
WHERE NOT CASE WHEN coalesce(contains(typ, 'kantonal'), false)
               THEN contains(coalesce(kantonaletypbezeichnung, '_NULL_'), 'S3P')
               ELSE contains(coalesce(kantonaletypbezeichnung, '_NULL_'), '_NULL_') END
