, top AS (
    SELECT statement_locator FROM c_lines
    WHERE trim(status, ' ') = 'PENDING' AND statement_locator IS NOT NULL
    GROUP BY 1 ORDER BY count(DISTINCT id) DESC, statement_locator LIMIT 1
)
SELECT id, supplier_id, record_locator, amount, currency FROM c_lines
WHERE trim(status, ' ') = 'PENDING' AND statement_locator = (SELECT statement_locator FROM top)
