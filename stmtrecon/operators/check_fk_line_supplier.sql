SELECT id, supplier_id FROM c_lines WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM c_suppliers)
