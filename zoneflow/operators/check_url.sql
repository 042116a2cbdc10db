-- Document URLs not starting with 'http', case-sensitively.
SELECT 'legal_document' AS table_name, CAST(t_id AS BIGINT) AS t_id, 'textimweb' AS column_name, 'url' AS rule, 'warning' AS severity, CAST(textimweb AS VARCHAR) AS value
FROM legal_document
WHERE textimweb IS NOT NULL AND NOT starts_with(textimweb, 'http')
