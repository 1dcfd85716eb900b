SELECT g.id, g.hotel_statement_id, g.payment_order_id, g.conciliated_amount, g.conciliated_amount_currency,
    g.adjustment_amount, g.adjustment_amount_currency, s.name AS status, g.created, g.modified
FROM c_ledger g JOIN c_status s ON s.id = g.status_id
