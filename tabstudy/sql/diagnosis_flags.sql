-- Diagnosis-group flags per admission from stored code prefixes.
SELECT hadm_id, min(subject_id) AS subject_id, count(*) AS n_codes,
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
FROM diagnoses_icd GROUP BY hadm_id
