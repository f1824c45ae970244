-- view: cohort_staging
-- view: cohort_members
-- view: flag_contingency
-- Yule's Q of every ordered pair of flags, rounded to 2 decimals, and 1 - |Q|.
SELECT flag_a, flag_b,
       round(CASE WHEN n_ff * n_tt + n_ft * n_tf <> 0 THEN (n_ff::DOUBLE * n_tt - n_ft::DOUBLE * n_tf) / (n_ff::DOUBLE * n_tt + n_ft::DOUBLE * n_tf) END, 2) AS q,
       1 - abs(round(CASE WHEN n_ff * n_tt + n_ft * n_tf <> 0 THEN (n_ff::DOUBLE * n_tt - n_ft::DOUBLE * n_tf) / (n_ff::DOUBLE * n_tt + n_ft::DOUBLE * n_tf) END, 2)) AS dissimilarity
FROM flag_contingency
