, r_ledger AS (
    SELECT * FROM c_ledger WHERE hotel_statement_id IS NOT NULL
),
r_lines AS (
    SELECT DISTINCT ON (code, CASE WHEN code IS NULL THEN id END) *
    FROM (
        SELECT *, upper(record_locator) AS code FROM c_lines
        WHERE supplier_id IS NULL OR supplier_id IN (SELECT id FROM c_suppliers)
    )
    ORDER BY code, CASE WHEN code IS NULL THEN id END, id
),
r_orders AS (
    SELECT DISTINCT ON (code, CASE WHEN code IS NULL THEN id END) *
    FROM (
        SELECT *, upper(record_locator) AS code FROM c_orders
        WHERE (supplier_id IS NULL OR supplier_id IN (SELECT id FROM c_suppliers))
            AND id NOT IN (
                SELECT payment_order_id FROM c_ledger WHERE hotel_statement_id IS NULL AND payment_order_id IS NOT NULL
            )
    )
    ORDER BY code, CASE WHEN code IS NULL THEN id END, id
),
r_decided AS (
    SELECT l.id AS line_id, o.id AS order_id, l.amount, l.currency, o.total_cost - l.amount AS difference,
        CASE
            WHEN o.id IS NULL THEN 4
            WHEN o.checkout > TIMESTAMP '2017-09-01 00:00:00' THEN 1
            WHEN NOT (rpad(o.total_cost_currency, CAST(greatest(3, length(o.total_cost_currency)) AS INTEGER), ' ')
                LIKE rpad(l.currency, CAST(greatest(3, length(l.currency)) AS INTEGER), ' ')) THEN 2
            WHEN difference * 100 < s.conciliation_tolerance_perc * l.amount
                AND difference < s.conciliation_tolerance_max THEN 5
            ELSE 3
        END AS outcome
    FROM r_lines l
    JOIN c_suppliers s ON s.id = l.supplier_id
    LEFT JOIN (
        SELECT * FROM r_orders WHERE id NOT IN (SELECT payment_order_id FROM r_ledger WHERE payment_order_id IS NOT NULL)
    ) o ON o.code = l.code AND o.supplier_id = l.supplier_id
    WHERE l.id NOT IN (SELECT hotel_statement_id FROM r_ledger)
)
SELECT
    CAST((SELECT coalesce(max(id), 0) FROM c_ledger) + row_number() OVER (ORDER BY line_id) AS BIGINT) AS id,
    line_id AS hotel_statement_id,
    CASE WHEN outcome IN (3, 5) THEN order_id END AS payment_order_id,
    CASE WHEN outcome IN (3, 5) THEN amount END AS conciliated_amount,
    CASE WHEN outcome IN (3, 5) THEN currency END AS conciliated_amount_currency,
    CASE WHEN outcome = 5 THEN CAST(difference AS DECIMAL(10, 2)) END AS adjustment_amount,
    CASE WHEN outcome = 5 THEN currency END AS adjustment_amount_currency,
    outcome AS status_id,
    TIMESTAMP '2017-09-01 00:00:00' AS created,
    TIMESTAMP '2017-09-01 00:00:00' AS modified
FROM r_decided
