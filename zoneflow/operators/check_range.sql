-- Document municipality numbers outside 1..9999.
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'gemeinde' AS column_name, 'range' AS rule, 'error' AS severity, CAST(gemeinde AS VARCHAR) AS value
FROM legal_document
WHERE gemeinde IS NOT NULL AND (gemeinde < 1 OR gemeinde > 9999)
