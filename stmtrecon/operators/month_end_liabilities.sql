, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(checkout)), date_trunc('month', max(checkout)), INTERVAL 1 MONTH)) AS month
    FROM c_orders
),
settlements AS (
    SELECT payment_order_id, min(created) AS settled
    FROM c_ledger
    WHERE payment_order_id IS NOT NULL AND (status_id = 5 OR (status_id IS NULL AND status = 'CONCILIATED'))
    GROUP BY 1
)
SELECT CAST(month AS DATE) AS month, supplier_id, total_cost_currency AS currency,
    count(*) AS orders, CAST(sum(total_cost) AS DECIMAL(20, 2)) AS owed
FROM months
JOIN c_orders ON checkout < month + INTERVAL 1 MONTH
LEFT JOIN settlements ON payment_order_id = id
WHERE payment_order_id IS NULL OR settled >= month + INTERVAL 1 MONTH
GROUP BY ALL
