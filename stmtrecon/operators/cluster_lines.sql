SELECT * FROM c_lines
