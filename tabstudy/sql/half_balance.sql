-- view: cohort_staging
-- view: cohort_members
-- view: balanced_halves
-- Rows and positives of every target per half.
WITH j AS (SELECT m.*, h.half FROM cohort_members m JOIN balanced_halves h USING (subject_id)),
l AS (UNPIVOT (SELECT subject_id, half, diabetes_diagnosed, hypertensive_diagnosed, ischematic_diagnosed, heart_diagnosed, overweight_diagnosed, anemia_diagnosed, respiratory_diagnosed, hypotension_diagnosed, lipoid_diagnosed, atrial_diagnosed, purpura_diagnosed, alcohol_diagnosed FROM j) ON diabetes_diagnosed, hypertensive_diagnosed, ischematic_diagnosed, heart_diagnosed, overweight_diagnosed, anemia_diagnosed, respiratory_diagnosed, hypotension_diagnosed, lipoid_diagnosed, atrial_diagnosed, purpura_diagnosed, alcohol_diagnosed INTO NAME target VALUE v)
SELECT target, half, count(*) AS n_rows, count(*) FILTER (WHERE v) AS n_pos, count(*) FILTER (WHERE v) / count(*) AS share
FROM l GROUP BY ALL
