SELECT id, count(*) AS rows FROM conciliation GROUP BY id HAVING count(*) > 1 OR id IS NULL
