, first_line AS (
    SELECT supplier_id, record_locator FROM c_lines
    WHERE trim(status, ' ') = 'PENDING' AND supplier_id IS NOT NULL AND record_locator IS NOT NULL
    ORDER BY id LIMIT 1
)
SELECT o.id, o.total_cost, o.total_cost_currency, o.status, o.checkin, o.checkout
FROM c_orders o, first_line f
WHERE trim(o.status, ' ') = 'PENDING' AND o.supplier_id = f.supplier_id
  AND lower(o.record_locator) = lower(f.record_locator)
  AND o.supplier_id IN (SELECT id FROM c_suppliers)
