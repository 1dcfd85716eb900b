, f_pending AS (
    SELECT * FROM c_lines
    WHERE id NOT IN (SELECT hotel_statement_id FROM c_ledger)
),
f_open AS (
    SELECT * FROM c_orders
    WHERE id NOT IN (SELECT payment_order_id FROM c_ledger WHERE payment_order_id IS NOT NULL)
),
f_candidates AS (
    SELECT
        l.id AS hotel_statement_id, l.supplier_id, l.record_locator, l.amount, l.currency,
        s.conciliation_tolerance_perc AS tolerance_perc,
        s.conciliation_tolerance_max AS tolerance_max,
        o.id AS payment_order_id, o.total_cost, o.total_cost_currency, o.checkin, o.checkout
    FROM f_pending l
    JOIN c_suppliers s ON s.id = l.supplier_id
    LEFT JOIN f_open o ON o.record_locator = l.record_locator AND o.supplier_id = l.supplier_id
),
f_decided AS (
    SELECT *,
        CASE WHEN status_id = 5 THEN CAST(round(total_cost - amount, 2) AS DECIMAL(10, 2)) END AS adjustment_amount
    FROM (
        SELECT *,
            CASE
                WHEN payment_order_id IS NULL THEN 4
                WHEN checkout > TIMESTAMP '2017-09-01 00:00:00' THEN 1
                WHEN NOT ((CASE WHEN length(total_cost_currency) < 3 THEN rpad(total_cost_currency, 3, ' ') ELSE total_cost_currency END)
                          LIKE (CASE WHEN length(currency) < 3 THEN rpad(currency, 3, ' ') ELSE currency END)) THEN 2
                WHEN (total_cost - amount) * 100 < tolerance_perc * amount
                     AND (total_cost - amount) < tolerance_max THEN 5
                ELSE 3
            END AS status_id
        FROM f_candidates
    )
),
g_work AS (
    SELECT * FROM c_lines
    WHERE trim(status, ' ') = 'PENDING' AND statement_locator IS NOT NULL
),
g_orders AS (
    SELECT supplier_id, lower(record_locator) AS code_key, count(*) AS n, min(id) AS oid
    FROM c_orders
    WHERE trim(status, ' ') = 'PENDING' AND record_locator IS NOT NULL AND supplier_id IS NOT NULL
    GROUP BY 1, 2
),
g_cand AS (
    SELECT
        w.id AS hotel_statement_id, w.statement_locator, w.supplier_id, w.record_locator,
        w.amount, w.currency,
        s.conciliation_tolerance_perc AS tolerance_perc,
        s.conciliation_tolerance_max AS tolerance_max,
        CASE WHEN s.id IS NULL THEN 'NO_SUPPLIER' WHEN coalesce(g.n, 0) >= 2 THEN 'MANY_ORDERS' END AS reason,
        CAST(coalesce(g.n, 0) AS BIGINT) AS n_orders,
        o.id AS payment_order_id, o.total_cost, o.total_cost_currency, o.checkin, o.checkout
    FROM g_work w
    LEFT JOIN c_suppliers s ON s.id = w.supplier_id
    LEFT JOIN g_orders g ON g.supplier_id = w.supplier_id AND g.code_key = lower(w.record_locator)
    LEFT JOIN c_orders o ON o.id = g.oid
),
g_raw AS (
    SELECT *,
        CASE
            WHEN reason IS NOT NULL THEN NULL
            WHEN payment_order_id IS NULL THEN 4
            WHEN checkout > TIMESTAMP '2017-09-01 00:00:00' THEN 1
            WHEN NOT ((CASE WHEN length(total_cost_currency) < 3 THEN rpad(total_cost_currency, 3, ' ') ELSE total_cost_currency END)
                      LIKE (CASE WHEN length(currency) < 3 THEN rpad(currency, 3, ' ') ELSE currency END)) THEN 2
            WHEN (total_cost - amount) * 100 < tolerance_perc * amount
                 AND (total_cost - amount) < tolerance_max THEN 5
            ELSE 3
        END AS raw_status
    FROM g_cand
),
g_first AS (
    SELECT payment_order_id, statement_locator AS f_loc, hotel_statement_id AS f_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY payment_order_id ORDER BY statement_locator, hotel_statement_id) AS rn
        FROM g_raw WHERE raw_status = 5
    ) WHERE rn = 1
),
g_marked AS (
    SELECT r.*,
        coalesce(r.raw_status IS NOT NULL AND f.f_id IS NOT NULL
            AND (r.statement_locator > f.f_loc OR (r.statement_locator = f.f_loc AND r.hotel_statement_id > f.f_id)), false) AS later
    FROM g_raw r LEFT JOIN g_first f ON f.payment_order_id = r.payment_order_id
),
g_decided AS (
    SELECT
        hotel_statement_id, statement_locator, supplier_id, record_locator, amount, currency,
        CASE WHEN status_id IN (3, 5) THEN payment_order_id END AS payment_order_id,
        status_id,
        CASE WHEN status_id = 5 THEN CAST(round(total_cost - amount, 2) AS DECIMAL(10, 2)) END AS adjustment_amount
    FROM (
        SELECT *, CAST(CASE WHEN later THEN 4 ELSE raw_status END AS INTEGER) AS status_id FROM g_marked
    )
)
