-- Code-list rows with a NULL label field, and rows whose itfcode repeats within its list.
SELECT liste, itfcode, ilicode, 'ilicode' AS column_name, 'not_null' AS rule, 'error' AS severity FROM code_list WHERE ilicode IS NULL
UNION ALL
SELECT liste, itfcode, ilicode, 'inactive', 'not_null', 'error' FROM code_list WHERE inactive IS NULL
UNION ALL
SELECT liste, itfcode, ilicode, 'dispname', 'not_null', 'error' FROM code_list WHERE dispname IS NULL
UNION ALL
SELECT c.liste, c.itfcode, c.ilicode, 'itfcode', 'unique', 'error'
FROM code_list AS c
WHERE c.itfcode IS NOT NULL
  AND (SELECT count(*) FROM code_list AS d WHERE d.liste = c.liste AND d.itfcode = c.itfcode) > 1
