, added AS (
    SELECT hotel_statement_id, payment_order_id, amount, currency, status_id FROM f_decided
),
due AS (
    SELECT * FROM c_lines WHERE id IN (
        SELECT hotel_statement_id FROM c_ledger WHERE hotel_statement_id IS NOT NULL
        GROUP BY 1
        HAVING arg_max(coalesce(status_id, CASE status WHEN 'CHECKOUT_PENDING' THEN 1 END, 0), id) = 1
    )
),
retried AS (
    SELECT l.id AS hotel_statement_id, o.id AS payment_order_id, l.amount, l.currency, o.total_cost - l.amount AS difference
    FROM due l
    JOIN c_suppliers s ON s.id = l.supplier_id
    JOIN f_open o ON o.record_locator = l.record_locator AND o.supplier_id = l.supplier_id
    WHERE o.id NOT IN (SELECT payment_order_id FROM added WHERE status_id IN (3, 5))
        AND (o.checkout > TIMESTAMP '2017-09-01 00:00:00') IS NOT TRUE
        AND (rpad(o.total_cost_currency, CAST(greatest(3, length(o.total_cost_currency)) AS INTEGER), ' ')
            LIKE rpad(l.currency, CAST(greatest(3, length(l.currency)) AS INTEGER), ' ')) IS NOT FALSE
        AND difference * 100 < s.conciliation_tolerance_perc * l.amount
        AND difference < s.conciliation_tolerance_max
),
claims AS (
    SELECT hotel_statement_id, payment_order_id, amount, currency FROM added WHERE status_id = 5
    UNION ALL
    SELECT hotel_statement_id, payment_order_id, amount, currency FROM retried
),
accepted AS (
    SELECT hotel_statement_id, payment_order_id FROM claims
    UNION ALL
    SELECT hotel_statement_id, payment_order_id FROM c_ledger
    WHERE status_id = 5 OR (status_id IS NULL AND status = 'CONCILIATED')
),
judged AS (
    SELECT o.supplier_id, c.currency, c.amount AS claimed,
        c.payment_order_id IN (SELECT payment_order_id FROM accepted WHERE payment_order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
        OR c.hotel_statement_id IN (SELECT hotel_statement_id FROM accepted WHERE hotel_statement_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
        AS hold
    FROM claims c LEFT JOIN c_orders o ON o.id = c.payment_order_id
)
SELECT supplier_id, currency,
    count(*) FILTER (NOT hold) AS payments,
    CAST(coalesce(sum(claimed) FILTER (NOT hold), 0) AS DECIMAL(20, 2)) AS amount,
    count(*) FILTER (hold) AS held,
    CAST(coalesce(sum(claimed) FILTER (hold), 0) AS DECIMAL(20, 2)) AS held_amount
FROM judged
GROUP BY ALL
