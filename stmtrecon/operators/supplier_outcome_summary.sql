, lv AS (SELECT g.*, s.name AS sname FROM c_ledger g JOIN c_status s ON s.id = g.status_id)
SELECT l.supplier_id, lv.sname AS status, count(*) AS decisions, count(DISTINCT lv.hotel_statement_id) AS lines
FROM lv LEFT JOIN c_lines l ON l.id = lv.hotel_statement_id
GROUP BY 1, 2
