-- dd.mm.yyyy - status
SELECT t_id, strftime(rechtskraftdatum, '%d.%m.%Y') || ' - ' || rechtsstatus AS label FROM legal_status
