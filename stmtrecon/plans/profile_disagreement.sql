, fin AS (SELECT hotel_statement_id, min(status_id) AS final_status FROM f_decided GROUP BY 1),
leg AS (SELECT hotel_statement_id, status_id AS legacy_status FROM g_decided)
SELECT coalesce(fin.hotel_statement_id, leg.hotel_statement_id) AS hotel_statement_id,
    CAST(fin.final_status AS INTEGER) AS final_status, CAST(leg.legacy_status AS INTEGER) AS legacy_status
FROM fin FULL JOIN leg ON fin.hotel_statement_id = leg.hotel_statement_id
WHERE fin.final_status IS DISTINCT FROM leg.legacy_status
