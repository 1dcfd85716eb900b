, lv AS (SELECT g.*, s.name AS sname FROM c_ledger g JOIN c_status s ON s.id = g.status_id)
SELECT adjustment_amount_currency AS currency, count(*) AS rows,
    CAST(sum(adjustment_amount) AS DECIMAL(20, 2)) AS total,
    min(adjustment_amount) AS smallest, max(adjustment_amount) AS largest,
    count(*) FILTER (WHERE adjustment_amount < 0) AS under
FROM lv
WHERE sname = 'CONCILIATED' AND adjustment_amount IS NOT NULL
GROUP BY 1
