SELECT id, name FROM c_status
