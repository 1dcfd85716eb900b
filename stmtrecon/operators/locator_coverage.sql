SELECT code,
    CASE WHEN bool_or(l) AND bool_or(o) THEN 'both' WHEN bool_or(l) THEN 'lines' ELSE 'orders' END AS side
FROM (
    SELECT lower(record_locator) AS code, true AS l, false AS o FROM c_lines
    UNION ALL SELECT lower(record_locator), false, true FROM c_orders
)
WHERE code IS NOT NULL
GROUP BY code
