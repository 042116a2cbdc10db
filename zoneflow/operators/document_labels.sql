-- Abbreviation or type, a space, number or key.
SELECT t_id, coalesce(abkuerzung, titel) || ' ' || coalesce(offiziellenr, CAST(t_id AS VARCHAR)) AS label FROM legal_document
