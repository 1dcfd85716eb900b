SELECT * FROM f_open
