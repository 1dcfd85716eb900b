SELECT * FROM c_lines
WHERE id NOT IN (
    SELECT id FROM hotel_statement
    WHERE strlen(rtrim(record_locator, ' ')) > 6 OR strlen(rtrim(currency, ' ')) > 3
       OR strlen(rtrim(statement_locator, ' ')) > 20 OR strlen(rtrim(status, ' ')) > 200
       OR abs(id) > 9999999999 OR abs(supplier_id) > 9999999999
)
