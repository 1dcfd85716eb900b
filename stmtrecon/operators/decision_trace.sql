SELECT
    hotel_statement_id,
    payment_order_id,
    'line ' || coalesce(CAST(hotel_statement_id AS VARCHAR), '')
        || ' supplier ' || coalesce(CAST(supplier_id AS VARCHAR), '')
        || ' code ' || coalesce(record_locator, '')
        || ' order ' || coalesce(CAST(payment_order_id AS VARCHAR), '') AS message,
    CASE status_id
        WHEN 4 THEN 'Not Found'
        WHEN 1 THEN 'Checkout Pending'
        WHEN 2 THEN 'Wrong Currency'
        WHEN 3 THEN 'Error Tolerance'
        WHEN 5 THEN 'Conciliated'
    END AS label
FROM f_decided
