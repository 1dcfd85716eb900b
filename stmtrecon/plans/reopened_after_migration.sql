, valid AS (
    SELECT g.hotel_statement_id, g.payment_order_id, s.id IS NOT NULL AS ok
    FROM c_ledger g LEFT JOIN c_status s ON s.id = g.status_id
)
SELECT 'line' AS entity, l.id, l.status AS legacy_status,
    NOT EXISTS (SELECT 1 FROM c_ledger g WHERE g.hotel_statement_id = l.id) AS reprocessed
FROM c_lines l
WHERE (l.status IS NULL OR trim(l.status, ' ') <> 'PENDING')
  AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.hotel_statement_id = l.id AND v.ok)
UNION ALL
SELECT 'order', o.id, o.status,
    NOT EXISTS (SELECT 1 FROM c_ledger g WHERE g.payment_order_id = o.id)
FROM c_orders o
WHERE (o.status IS NULL OR trim(o.status, ' ') <> 'PENDING')
  AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.payment_order_id = o.id AND v.ok)
