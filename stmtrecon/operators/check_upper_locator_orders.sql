SELECT id, record_locator FROM c_orders WHERE record_locator <> upper(record_locator)
