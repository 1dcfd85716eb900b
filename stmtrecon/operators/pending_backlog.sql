SELECT supplier_id, currency, count(*) AS lines,
    CAST(sum(amount) AS DECIMAL(20, 2)) AS claimed, min(created) AS oldest
FROM f_pending GROUP BY 1, 2
