SELECT s.id AS status_id, s.name, count(d.status_id) AS rows,
    CAST(sum(d.adjustment_amount) AS DECIMAL(20, 2)) AS adjustment_sum
FROM (VALUES (1, 'CHECKOUT_PENDING'), (2, 'WRONG_CURRENCY'), (3, 'ERROR_TOLERANCE'), (4, 'NOT_FOUND'), (5, 'CONCILIATED')) s(id, name)
LEFT JOIN f_decided d ON d.status_id = s.id
GROUP BY s.id, s.name
