, unmatched AS (
    SELECT l.id AS hotel_statement_id, l.supplier_id, l.record_locator
    FROM f_pending l
    WHERE l.record_locator IS NOT NULL AND l.supplier_id IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM f_open o
          WHERE o.record_locator = l.record_locator AND o.supplier_id = l.supplier_id)
),
per_code AS (
    SELECT record_locator, count(*) AS orders, min(id) AS first_id
    FROM f_open WHERE record_locator IS NOT NULL AND supplier_id IS NOT NULL GROUP BY record_locator
)
SELECT u.hotel_statement_id, u.supplier_id, u.record_locator, p.orders,
    p.first_id AS payment_order_id, o.supplier_id AS order_supplier_id
FROM unmatched u
JOIN per_code p ON p.record_locator = u.record_locator
JOIN f_open o ON o.id = p.first_id
