-- view: cohort_staging
-- view: cohort_members
-- 2x2 counts for every ordered pair of diagnosis flags over the cohort.
WITH f AS (SELECT subject_id, diabetes_diagnosed, hypertensive_diagnosed, ischematic_diagnosed, heart_diagnosed, overweight_diagnosed, anemia_diagnosed, respiratory_diagnosed, hypotension_diagnosed, lipoid_diagnosed, atrial_diagnosed, purpura_diagnosed, alcohol_diagnosed FROM cohort_members),
l AS (UNPIVOT f ON diabetes_diagnosed, hypertensive_diagnosed, ischematic_diagnosed, heart_diagnosed, overweight_diagnosed, anemia_diagnosed, respiratory_diagnosed, hypotension_diagnosed, lipoid_diagnosed, atrial_diagnosed, purpura_diagnosed, alcohol_diagnosed INTO NAME flag VALUE v)
SELECT a.flag AS flag_a, b.flag AS flag_b,
       count(*) FILTER (WHERE NOT a.v AND NOT b.v) AS n_ff, count(*) FILTER (WHERE NOT a.v AND b.v) AS n_ft,
       count(*) FILTER (WHERE a.v AND NOT b.v) AS n_tf, count(*) FILTER (WHERE a.v AND b.v) AS n_tt
FROM l a JOIN l b USING (subject_id) GROUP BY ALL
