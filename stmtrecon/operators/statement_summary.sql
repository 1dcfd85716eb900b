SELECT statement_locator, count(*) AS lines,
    count(*) FILTER (WHERE trim(status, ' ') = 'PENDING') AS pending,
    CAST(sum(amount) AS DECIMAL(20, 2)) AS claimed,
    min(created) AS first_created, max(created) AS last_created
FROM c_lines
WHERE statement_locator IS NOT NULL
GROUP BY 1
