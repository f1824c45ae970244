-- view: cohort_staging
-- Event rows of the first admission per patient.
SELECT subject_id, first_admission_id, chartevents_count, outputevents_count, labevents_count, microbiologyevents_count, diagnoses_count
FROM cohort_staging
