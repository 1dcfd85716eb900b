, per_code AS (
    SELECT lower(record_locator) AS code, count(DISTINCT id) AS n, min(id) AS only_id
    FROM c_lines WHERE record_locator IS NOT NULL GROUP BY 1
)
SELECT o.id, CASE WHEN p.n = 1 THEN p.only_id END AS hotel_statement_id, coalesce(p.n, 0) AS lines
FROM c_orders o LEFT JOIN per_code p ON p.code = lower(o.record_locator)
