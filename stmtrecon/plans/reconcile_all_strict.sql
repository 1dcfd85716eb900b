SELECT 'check_pk_lines' AS check_name, (SELECT count(*) FROM (
    SELECT id, count(*) AS rows FROM hotel_statement GROUP BY id HAVING count(*) > 1 OR id IS NULL
)) AS violations
UNION ALL
SELECT 'check_pk_orders' AS check_name, (SELECT count(*) FROM (
    SELECT id, count(*) AS rows FROM payment_order GROUP BY id HAVING count(*) > 1 OR id IS NULL
)) AS violations
UNION ALL
SELECT 'check_pk_suppliers' AS check_name, (SELECT count(*) FROM (
    SELECT id, count(*) AS rows FROM hotel_supplier GROUP BY id HAVING count(*) > 1 OR id IS NULL
)) AS violations
UNION ALL
SELECT 'check_pk_ledger' AS check_name, (SELECT count(*) FROM (
    SELECT id, count(*) AS rows FROM conciliation GROUP BY id HAVING count(*) > 1 OR id IS NULL
)) AS violations
UNION ALL
SELECT 'check_fk_line_supplier' AS check_name, (SELECT count(*) FROM (
    SELECT id, supplier_id FROM c_lines WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM c_suppliers)
)) AS violations
UNION ALL
SELECT 'check_fk_order_supplier' AS check_name, (SELECT count(*) FROM (
    SELECT id, supplier_id FROM c_orders WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM c_suppliers)
)) AS violations
UNION ALL
SELECT 'check_fk_ledger_status' AS check_name, (SELECT count(*) FROM (
    SELECT id, status_id FROM c_ledger WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM c_status)
)) AS violations
UNION ALL
SELECT 'check_unique_locator_lines' AS check_name, (SELECT count(*) FROM (
    SELECT record_locator, count(DISTINCT id) AS rows FROM c_lines WHERE record_locator IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
)) AS violations
UNION ALL
SELECT 'check_unique_locator_orders' AS check_name, (SELECT count(*) FROM (
    SELECT record_locator, count(DISTINCT id) AS rows FROM c_orders WHERE record_locator IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
)) AS violations
UNION ALL
SELECT 'check_upper_locator_lines' AS check_name, (SELECT count(*) FROM (
    SELECT id, record_locator FROM c_lines WHERE record_locator <> upper(record_locator)
)) AS violations
UNION ALL
SELECT 'check_upper_locator_orders' AS check_name, (SELECT count(*) FROM (
    SELECT id, record_locator FROM c_orders WHERE record_locator <> upper(record_locator)
)) AS violations
UNION ALL
SELECT 'ledger_null_line_ids' AS check_name, (SELECT count(*) FROM (
    SELECT id, payment_order_id, status_id FROM c_ledger WHERE hotel_statement_id IS NULL
)) AS violations
