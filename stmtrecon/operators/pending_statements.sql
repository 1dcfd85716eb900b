SELECT statement_locator, count(DISTINCT id) AS lines
FROM c_lines
WHERE trim(status, ' ') = 'PENDING' AND statement_locator IS NOT NULL
GROUP BY statement_locator
