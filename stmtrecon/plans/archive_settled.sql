, outcomes AS (
    SELECT *, coalesce(status_id, CASE status WHEN 'CHECKOUT_PENDING' THEN 1 END) AS outcome FROM c_ledger
)
SELECT 'line' AS entity, l.id, max(o.created) AS settled
FROM c_lines l JOIN outcomes o ON o.hotel_statement_id = l.id
GROUP BY l.id
HAVING max(o.created) < TIMESTAMP '2017-01-01 00:00:00' AND count(*) = count(o.created)
    AND coalesce(arg_max(coalesce(o.outcome, 0), o.id), 0) <> 1
UNION ALL
SELECT 'order' AS entity, p.id, max(o.created) AS settled
FROM c_orders p JOIN outcomes o ON o.payment_order_id = p.id
GROUP BY p.id
HAVING max(o.created) < TIMESTAMP '2017-01-01 00:00:00' AND count(*) = count(o.created)
