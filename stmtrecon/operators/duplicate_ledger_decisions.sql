SELECT hotel_statement_id, count(*) AS decisions,
    list(id ORDER BY id) AS ledger_ids,
    list(status_id ORDER BY id) AS status_ids
FROM c_ledger
WHERE hotel_statement_id IS NOT NULL
GROUP BY hotel_statement_id
HAVING count(*) >= 2
