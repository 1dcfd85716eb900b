SELECT DISTINCT id, "column" FROM (
    SELECT id, 'statement_locator' AS "column" FROM conciliation WHERE strlen(rtrim(statement_locator, ' ')) > 20
    UNION ALL SELECT id, 'conciliated_amount_currency' FROM conciliation WHERE strlen(rtrim(conciliated_amount_currency, ' ')) > 3
    UNION ALL SELECT id, 'adjustment_amount_currency' FROM conciliation WHERE strlen(rtrim(adjustment_amount_currency, ' ')) > 3
    UNION ALL SELECT id, 'status' FROM conciliation WHERE strlen(rtrim(status, ' ')) > 20
    UNION ALL SELECT id, 'status_id' FROM conciliation WHERE status_id NOT BETWEEN -9 AND 9
    UNION ALL SELECT id, 'id' FROM conciliation WHERE abs(id) > 9999999999
    UNION ALL SELECT id, 'hotel_statement_id' FROM conciliation WHERE abs(hotel_statement_id) > 9999999999
    UNION ALL SELECT id, 'payment_order_id' FROM conciliation WHERE abs(payment_order_id) > 9999999999
)
