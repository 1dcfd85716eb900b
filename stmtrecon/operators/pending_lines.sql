SELECT * FROM f_pending
