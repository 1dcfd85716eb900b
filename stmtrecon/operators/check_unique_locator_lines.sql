SELECT record_locator, count(DISTINCT id) AS rows FROM c_lines WHERE record_locator IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
