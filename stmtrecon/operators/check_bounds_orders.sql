SELECT DISTINCT id, "column" FROM (
    SELECT id, 'record_locator' AS "column" FROM payment_order WHERE strlen(rtrim(record_locator, ' ')) > 6
    UNION ALL SELECT id, 'total_amount_currency' FROM payment_order WHERE strlen(rtrim(total_amount_currency, ' ')) > 3
    UNION ALL SELECT id, 'total_cost_currency' FROM payment_order WHERE strlen(rtrim(total_cost_currency, ' ')) > 3
    UNION ALL SELECT id, 'status' FROM payment_order WHERE strlen(rtrim(status, ' ')) > 20
    UNION ALL SELECT id, 'id' FROM payment_order WHERE abs(id) > 9999999999
    UNION ALL SELECT id, 'supplier_id' FROM payment_order WHERE abs(supplier_id) > 9999999999
)
