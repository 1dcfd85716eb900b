, per AS (SELECT supplier_id, count(DISTINCT id) AS lines FROM c_lines GROUP BY 1)
SELECT supplier_id, lines, CAST(lines AS DOUBLE) / (SELECT sum(lines) FROM per) AS share
FROM per
WHERE CAST(lines AS DOUBLE) / (SELECT sum(lines) FROM per) >= 0.02
