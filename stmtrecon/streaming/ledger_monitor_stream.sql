SELECT s.name AS status, count(*) AS decisions,
    CAST(sum(g.adjustment_amount) AS DECIMAL(20, 2)) AS adjustment_sum,
    max(g.created) AS last_created
FROM c_ledger g JOIN c_status s ON s.id = g.status_id
GROUP BY s.name
