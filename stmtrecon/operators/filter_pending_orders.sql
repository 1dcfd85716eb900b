SELECT * FROM c_orders WHERE trim(status, ' ') = 'PENDING'
