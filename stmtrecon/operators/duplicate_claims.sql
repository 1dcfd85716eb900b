SELECT o.id AS payment_order_id, count(DISTINCT l.id) AS lines, list_sort(list(DISTINCT l.id)) AS line_ids
FROM c_orders o JOIN c_lines l ON l.supplier_id = o.supplier_id AND l.record_locator = o.record_locator
GROUP BY o.id
HAVING count(DISTINCT l.id) >= 2
