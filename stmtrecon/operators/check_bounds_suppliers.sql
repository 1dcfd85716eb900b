SELECT DISTINCT id, "column" FROM (
    SELECT id, 'legal_name' AS "column" FROM hotel_supplier WHERE strlen(rtrim(legal_name, ' ')) > 100
    UNION ALL SELECT id, 'tax_payer_id' FROM hotel_supplier WHERE strlen(rtrim(tax_payer_id, ' ')) > 20
    UNION ALL SELECT id, 'country' FROM hotel_supplier WHERE strlen(rtrim(country, ' ')) > 2
    UNION ALL SELECT id, 'conciliation_criteria' FROM hotel_supplier WHERE strlen(rtrim(conciliation_criteria, ' ')) > 10
    UNION ALL SELECT id, 'status' FROM hotel_supplier WHERE strlen(rtrim(status, ' ')) > 10
    UNION ALL SELECT id, 'id' FROM hotel_supplier WHERE abs(id) > 9999999999
)
