SELECT * FROM f_candidates
