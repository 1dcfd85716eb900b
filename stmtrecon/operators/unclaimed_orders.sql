SELECT o.id, o.supplier_id, o.record_locator, o.total_cost, o.total_cost_currency, o.checkout
FROM f_open o
WHERE o.checkout IS NOT NULL AND o.checkout <= TIMESTAMP '2017-09-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM c_lines l WHERE l.supplier_id = o.supplier_id AND l.record_locator = o.record_locator)
