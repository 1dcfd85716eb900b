SELECT id, payment_order_id, status_id FROM c_ledger WHERE hotel_statement_id IS NULL
