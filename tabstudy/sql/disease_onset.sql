-- view: cohort_staging
-- view: cohort_members
-- view: diagnosis_flags
-- First later admission with a diagnosis group that the first admission lacks.
WITH coded AS (
    SELECT a.subject_id, a.hadm_id, a.admittime, d.* EXCLUDE (subject_id, hadm_id, n_codes),
           row_number() OVER (PARTITION BY a.subject_id ORDER BY a.admittime, a.hadm_id) AS nth
    FROM admissions a JOIN cohort_members c ON c.subject_id = a.subject_id
    LEFT JOIN diagnosis_flags d ON d.hadm_id = a.hadm_id AND d.subject_id = a.subject_id),
long AS (
    SELECT subject_id, hadm_id, admittime, nth, target, coalesce(flag, false) AS flag
    FROM coded UNPIVOT INCLUDE NULLS (flag FOR target IN (COLUMNS('.*_diagnosed')))),
found AS (
    SELECT subject_id, target, count(*) - 1 AS n_later, bool_or(flag AND nth = 1) AS had,
           min(nth) FILTER (WHERE flag) AS at, min(admittime) AS first_time, max(admittime) AS last_time
    FROM long GROUP BY subject_id, target)
SELECT f.subject_id, f.target, f.n_later, f.at IS NOT NULL AS onset, o.hadm_id AS onset_hadm_id,
       date_diff('microsecond', first_time, coalesce(o.admittime, last_time)) / 86400000000.0 AS days
FROM found f LEFT JOIN coded o ON o.subject_id = f.subject_id AND o.nth = f.at
WHERE NOT had
