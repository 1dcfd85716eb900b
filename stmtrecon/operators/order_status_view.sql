, lv AS (SELECT g.*, s.name AS sname FROM c_ledger g JOIN c_status s ON s.id = g.status_id)
SELECT o.id, o.record_locator, o.supplier_id, o.total_amount, o.total_amount_currency, o.total_cost,
    o.total_cost_currency, coalesce(lv.sname, 'PENDING') AS status, o.checkin, o.checkout, o.created,
    CASE WHEN o.modified IS NULL THEN NULL
         WHEN lv.modified IS NULL THEN o.modified
         ELSE greatest(o.modified, lv.modified) END AS modified
FROM c_orders o LEFT JOIN lv ON lv.payment_order_id = o.id
