SELECT DISTINCT id, "column" FROM (
    SELECT id, 'record_locator' AS "column" FROM hotel_statement WHERE strlen(rtrim(record_locator, ' ')) > 6
    UNION ALL SELECT id, 'currency' FROM hotel_statement WHERE strlen(rtrim(currency, ' ')) > 3
    UNION ALL SELECT id, 'statement_locator' FROM hotel_statement WHERE strlen(rtrim(statement_locator, ' ')) > 20
    UNION ALL SELECT id, 'status' FROM hotel_statement WHERE strlen(rtrim(status, ' ')) > 200
    UNION ALL SELECT id, 'id' FROM hotel_statement WHERE abs(id) > 9999999999
    UNION ALL SELECT id, 'supplier_id' FROM hotel_statement WHERE abs(supplier_id) > 9999999999
)
