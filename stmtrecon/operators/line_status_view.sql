, lv AS (SELECT g.*, s.name AS sname FROM c_ledger g JOIN c_status s ON s.id = g.status_id)
SELECT l.id, l.record_locator, l.supplier_id, l.amount, l.currency,
    coalesce(lv.sname, 'PENDING') AS status, l.created,
    CASE WHEN l.modified IS NULL THEN NULL
         WHEN lv.modified IS NULL THEN l.modified
         ELSE greatest(l.modified, lv.modified) END AS modified
FROM c_lines l LEFT JOIN lv ON lv.hotel_statement_id = l.id
