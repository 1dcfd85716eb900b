SELECT id, status_id FROM c_ledger WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM c_status)
