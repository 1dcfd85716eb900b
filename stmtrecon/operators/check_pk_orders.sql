SELECT id, count(*) AS rows FROM payment_order GROUP BY id HAVING count(*) > 1 OR id IS NULL
