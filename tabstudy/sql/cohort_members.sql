-- view: cohort_staging
-- Staged patients that pass every cohort condition (stay under 60 days).
SELECT * FROM cohort_staging
WHERE age > 0 AND first_admission_id IS NOT NULL AND chartevents_count > 0 AND labevents_count > 0
  AND diagnoses_count > 0 AND time_spent < INTERVAL 60 DAY
