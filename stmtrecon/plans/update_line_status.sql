SELECT
    l.id, l.record_locator, l.supplier_id, l.amount, l.currency, l.statement_locator,
    CASE d.status_id
        WHEN 1 THEN 'CHECKOUT_PENDING' WHEN 2 THEN 'WRONG_CURRENCY' WHEN 3 THEN 'ERROR_TOLERANCE'
        WHEN 4 THEN 'NOT_FOUND' WHEN 5 THEN 'CONCILIATED' ELSE l.status
    END AS status,
    l.created,
    CASE WHEN d.status_id IS NOT NULL AND d.status_id <> 4 THEN TIMESTAMP '2017-09-01 00:00:00' ELSE l.modified END AS modified
FROM c_lines l
LEFT JOIN (SELECT * FROM g_decided WHERE status_id IS NOT NULL) d ON d.hotel_statement_id = l.id
