SELECT * FROM c_ledger
