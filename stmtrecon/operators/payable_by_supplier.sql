, lv AS (SELECT g.*, s.name AS sname FROM c_ledger g JOIN c_status s ON s.id = g.status_id)
SELECT o.supplier_id, lv.conciliated_amount_currency AS currency, count(DISTINCT lv.payment_order_id) AS orders,
    CAST(sum(lv.conciliated_amount) AS DECIMAL(20, 2)) AS amount,
    CAST(sum(lv.adjustment_amount) AS DECIMAL(20, 2)) AS adjustment
FROM lv LEFT JOIN c_orders o ON o.id = lv.payment_order_id
WHERE lv.sname = 'CONCILIATED'
GROUP BY 1, 2
