SELECT id,
    CASE WHEN nl AND no THEN 'both' WHEN nl THEN 'line' ELSE 'order' END AS missing
FROM (
    SELECT id,
        hotel_statement_id IS NOT NULL AND hotel_statement_id NOT IN (SELECT id FROM c_lines) AS nl,
        payment_order_id IS NOT NULL AND payment_order_id NOT IN (SELECT id FROM c_orders) AS no
    FROM c_ledger
)
WHERE nl OR no
