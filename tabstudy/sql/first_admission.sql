-- Earliest admission per subject (ties: smallest hadm_id) and the number of distinct admissions.
SELECT subject_id, hadm_id AS first_admission_id, admittime, dischtime, deathtime, n_admissions FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS rn,
         count(DISTINCT hadm_id) OVER (PARTITION BY subject_id) AS n_admissions
  FROM admissions) WHERE rn = 1
