SELECT * FROM c_orders
