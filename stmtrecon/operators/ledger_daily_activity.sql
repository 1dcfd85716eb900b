, lv AS (SELECT g.*, s.name AS sname FROM c_ledger g JOIN c_status s ON s.id = g.status_id)
SELECT CAST(created AS DATE) AS day, sname AS status, count(*) AS decisions,
    CAST(sum(adjustment_amount) AS DECIMAL(20, 2)) AS adjustment_sum
FROM lv GROUP BY 1, 2
