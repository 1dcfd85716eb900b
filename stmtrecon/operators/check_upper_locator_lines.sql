SELECT id, record_locator FROM c_lines WHERE record_locator <> upper(record_locator)
