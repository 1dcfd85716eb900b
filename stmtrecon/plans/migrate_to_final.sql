SELECT g.id, g.hotel_statement_id, g.payment_order_id, g.conciliated_amount, g.conciliated_amount_currency,
    g.adjustment_amount, g.adjustment_amount_currency,
    CAST(coalesce(g.status_id, (SELECT s.id FROM c_status s WHERE s.name = g.status)) AS INTEGER) AS status_id,
    g.created, g.modified
FROM c_ledger g
