SELECT * FROM c_lines WHERE trim(status, ' ') = 'PENDING'
