SELECT hotel_statement_id, reason, CASE WHEN reason = 'NO_SUPPLIER' THEN 0 ELSE n_orders END AS orders
FROM g_cand
WHERE reason IS NOT NULL
