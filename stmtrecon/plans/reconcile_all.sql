SELECT
    CAST((SELECT coalesce(max(id), 0) FROM c_ledger)
        + row_number() OVER (
            ORDER BY hotel_statement_id,
                CASE WHEN status_id IN (3, 5) THEN payment_order_id END NULLS FIRST,
                payment_order_id NULLS FIRST) AS BIGINT) AS id,
    hotel_statement_id,
    CASE WHEN status_id IN (3, 5) THEN payment_order_id END AS payment_order_id,
    CASE WHEN status_id IN (3, 5) THEN amount END AS conciliated_amount,
    CASE WHEN status_id IN (3, 5) THEN currency END AS conciliated_amount_currency,
    adjustment_amount,
    CASE WHEN status_id = 5 THEN currency END AS adjustment_amount_currency,
    status_id,
    TIMESTAMP '2017-09-01 00:00:00' AS created,
    TIMESTAMP '2017-09-01 00:00:00' AS modified
FROM f_decided
