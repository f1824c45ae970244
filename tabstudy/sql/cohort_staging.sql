-- One row per patient: demographics, first admission, stay, death flag,
-- event counts of the first admission and diagnosis-group flags.
WITH first_adm AS (
    SELECT subject_id, hadm_id, admittime, dischtime, deathtime
    FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS rn
        FROM admissions
    ) WHERE rn = 1
),
ev AS (
    SELECT subject_id, hadm_id, 0 AS src, NULL AS icd_code FROM chartevents
    UNION ALL SELECT subject_id, hadm_id, 1, NULL FROM outputevents
    UNION ALL SELECT subject_id, hadm_id, 2, NULL FROM labevents
    UNION ALL SELECT subject_id, hadm_id, 3, NULL FROM microbiologyevents
    UNION ALL SELECT subject_id, hadm_id, 4, icd_code FROM diagnoses_icd
),
summ AS (
    SELECT subject_id, hadm_id,
        count(*) FILTER (WHERE src = 0) AS chartevents_count,
        count(*) FILTER (WHERE src = 1) AS outputevents_count,
        count(*) FILTER (WHERE src = 2) AS labevents_count,
        count(*) FILTER (WHERE src = 3) AS microbiologyevents_count,
        count(*) FILTER (WHERE src = 4) AS diagnoses_count,
        coalesce(bool_or(left(icd_code, 3) IN ('249', '250', 'E08', 'E09', 'E10', 'E11', 'E12', 'E13')), false) AS diabetes_diagnosed,
        coalesce(bool_or(left(icd_code, 3) IN ('401', '402', '403', '404', '405', 'I10', 'I11', 'I12', 'I13', 'I14', 'I15', 'I16')), false) AS hypertensive_diagnosed,
        coalesce(bool_or(left(icd_code, 3) IN ('410', '411', '412', '413', '414', 'I20', 'I21', 'I22', 'I23', 'I24', 'I25')), false) AS ischematic_diagnosed,
        coalesce(bool_or(left(icd_code, 3) IN ('428', 'I50')), false) AS heart_diagnosed,
        coalesce(bool_or(left(icd_code, 3) IN ('278', 'E65', 'E66', 'E67', 'E68')), false) AS overweight_diagnosed,
        coalesce(bool_or(left(icd_code, 3) IN ('280', '281', '282', '283', '284', '285', 'D60', 'D61', 'D62', 'D63', 'D64')), false) AS anemia_diagnosed,
        coalesce(bool_or(left(icd_code, 3) IN ('466', '490', '491', '492', '493', '494', '495', '496', 'J40', 'J41', 'J42', 'J43', 'J44', 'J45', 'J46', 'J47')), false) AS respiratory_diagnosed,
        coalesce(bool_or(left(icd_code, 3) IN ('458', 'I95')), false) AS hypotension_diagnosed,
        coalesce(bool_or(left(icd_code, 3) IN ('272', 'E78')), false) AS lipoid_diagnosed,
        coalesce(bool_or(left(icd_code, 5) = '427.3' OR left(icd_code, 3) = 'I48'), false) AS atrial_diagnosed,
        coalesce(bool_or(left(icd_code, 3) IN ('287', 'D69')), false) AS purpura_diagnosed,
        coalesce(bool_or(left(icd_code, 3) IN ('303', 'F10')), false) AS alcohol_diagnosed
    FROM ev
    WHERE hadm_id IS NOT NULL
    GROUP BY subject_id, hadm_id
)
SELECT p.subject_id,
    p.anchor_age AS age,
    CASE WHEN p.gender = 'F' THEN 1 ELSE 0 END AS gender,
    f.hadm_id AS first_admission_id,
    f.dischtime - f.admittime AS time_spent,
    coalesce(f.deathtime IS NOT NULL, false) AS died,
    coalesce(s.chartevents_count, 0) AS chartevents_count,
    coalesce(s.outputevents_count, 0) AS outputevents_count,
    coalesce(s.labevents_count, 0) AS labevents_count,
    coalesce(s.microbiologyevents_count, 0) AS microbiologyevents_count,
    coalesce(s.diagnoses_count, 0) AS diagnoses_count,
    coalesce(s.diabetes_diagnosed, false) AS diabetes_diagnosed,
    coalesce(s.hypertensive_diagnosed, false) AS hypertensive_diagnosed,
    coalesce(s.ischematic_diagnosed, false) AS ischematic_diagnosed,
    coalesce(s.heart_diagnosed, false) AS heart_diagnosed,
    coalesce(s.overweight_diagnosed, false) AS overweight_diagnosed,
    coalesce(s.anemia_diagnosed, false) AS anemia_diagnosed,
    coalesce(s.respiratory_diagnosed, false) AS respiratory_diagnosed,
    coalesce(s.hypotension_diagnosed, false) AS hypotension_diagnosed,
    coalesce(s.lipoid_diagnosed, false) AS lipoid_diagnosed,
    coalesce(s.atrial_diagnosed, false) AS atrial_diagnosed,
    coalesce(s.purpura_diagnosed, false) AS purpura_diagnosed,
    coalesce(s.alcohol_diagnosed, false) AS alcohol_diagnosed
FROM patients p
LEFT JOIN first_adm f ON p.subject_id = f.subject_id
LEFT JOIN summ s ON s.subject_id = p.subject_id AND s.hadm_id = f.hadm_id
