, latest AS (
    SELECT hotel_statement_id, arg_max(coalesce(s.name, g.status), g.id) AS outcome
    FROM c_ledger g LEFT JOIN c_status s ON s.id = g.status_id
    WHERE hotel_statement_id IS NOT NULL
    GROUP BY hotel_statement_id
), named AS (SELECT DISTINCT hotel_statement_id FROM c_ledger WHERE hotel_statement_id IS NOT NULL)
SELECT * FROM (
    SELECT l.id AS hotel_statement_id, trim(l.status, ' ') AS line_status,
        CASE WHEN n.hotel_statement_id IS NULL THEN 'PENDING' ELSE x.outcome END AS ledger_status
    FROM c_lines l
    LEFT JOIN named n ON n.hotel_statement_id = l.id
    LEFT JOIN latest x ON x.hotel_statement_id = l.id
)
WHERE line_status IS NULL OR ledger_status IS NULL OR line_status <> ledger_status
