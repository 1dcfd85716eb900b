SELECT id, count(*) AS rows FROM hotel_statement GROUP BY id HAVING count(*) > 1 OR id IS NULL
