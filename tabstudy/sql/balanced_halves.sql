-- view: cohort_staging
-- view: cohort_members
-- Position in the order of all twelve flags then subject_id; even positions form half 1.
SELECT subject_id, row_number() OVER (ORDER BY diabetes_diagnosed, hypertensive_diagnosed, ischematic_diagnosed, heart_diagnosed, overweight_diagnosed, anemia_diagnosed, respiratory_diagnosed, hypotension_diagnosed, lipoid_diagnosed, atrial_diagnosed, purpura_diagnosed, alcohol_diagnosed, subject_id) - 1 AS position,
       CAST(CASE WHEN (row_number() OVER (ORDER BY diabetes_diagnosed, hypertensive_diagnosed, ischematic_diagnosed, heart_diagnosed, overweight_diagnosed, anemia_diagnosed, respiratory_diagnosed, hypotension_diagnosed, lipoid_diagnosed, atrial_diagnosed, purpura_diagnosed, alcohol_diagnosed, subject_id) - 1) % 2 = 0 THEN 1 ELSE 2 END AS INTEGER) AS half
FROM cohort_members
