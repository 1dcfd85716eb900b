SELECT hotel_statement_id, payment_order_id, status_id, adjustment_amount FROM f_decided
