SELECT * FROM c_suppliers
