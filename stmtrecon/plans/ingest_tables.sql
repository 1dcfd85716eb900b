, flagged AS (
    SELECT 'hotel_statement' AS table_name, id,
        strlen(rtrim(record_locator, ' ')) > 6 OR strlen(rtrim(currency, ' ')) > 3
        OR strlen(rtrim(statement_locator, ' ')) > 20 OR strlen(rtrim(status, ' ')) > 200
        OR abs(id) > 9999999999 OR abs(supplier_id) > 9999999999 AS bad
    FROM hotel_statement
    UNION ALL
    SELECT 'payment_order', id,
        strlen(rtrim(record_locator, ' ')) > 6 OR strlen(rtrim(total_amount_currency, ' ')) > 3
        OR strlen(rtrim(total_cost_currency, ' ')) > 3 OR strlen(rtrim(status, ' ')) > 20
        OR abs(id) > 9999999999 OR abs(supplier_id) > 9999999999
    FROM payment_order
    UNION ALL
    SELECT 'hotel_supplier', id,
        strlen(rtrim(legal_name, ' ')) > 100 OR strlen(rtrim(tax_payer_id, ' ')) > 20
        OR strlen(rtrim(country, ' ')) > 2 OR strlen(rtrim(conciliation_criteria, ' ')) > 10
        OR strlen(rtrim(status, ' ')) > 10 OR abs(id) > 9999999999
    FROM hotel_supplier
    UNION ALL
    SELECT 'conciliation', id,
        strlen(rtrim(statement_locator, ' ')) > 20 OR strlen(rtrim(conciliated_amount_currency, ' ')) > 3
        OR strlen(rtrim(adjustment_amount_currency, ' ')) > 3 OR strlen(rtrim(status, ' ')) > 20
        OR status_id NOT BETWEEN -9 AND 9 OR abs(id) > 9999999999
        OR abs(hotel_statement_id) > 9999999999 OR abs(payment_order_id) > 9999999999
    FROM conciliation
    UNION ALL
    SELECT 'conciliation_status', id, false FROM conciliation_status
)
SELECT table_name, count(*) AS rows_read,
    count(DISTINCT id) FILTER (WHERE NOT coalesce(bad, false)) AS rows_kept,
    count(*) FILTER (WHERE coalesce(bad, false)) AS rows_quarantined
FROM flagged GROUP BY table_name
