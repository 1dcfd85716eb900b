SELECT id, count(*) AS rows FROM hotel_supplier GROUP BY id HAVING count(*) > 1 OR id IS NULL
