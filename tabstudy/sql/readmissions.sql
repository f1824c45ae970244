-- The next stay that begins after each survived discharge, and the outcome within 30 days.
SELECT a.hadm_id, a.subject_id, date_diff('microsecond', a.admittime, a.dischtime) / 86400000000.0 AS stay_days,
       (SELECT count(*) FROM admissions p WHERE p.subject_id = a.subject_id
            AND (p.admittime, p.hadm_id) < (a.admittime, a.hadm_id)) AS n_prior,
       n.hadm_id AS next_hadm_id, n.days AS days_to_next,
       CASE WHEN n.days <= 30 THEN 'readmitted'
            WHEN p.dod >= date_trunc('day', a.dischtime) AND p.dod <= a.dischtime + INTERVAL 30 DAY THEN 'died'
            ELSE 'none' END AS outcome
FROM admissions a LEFT JOIN patients p ON p.subject_id = a.subject_id
LEFT JOIN (
    SELECT x.hadm_id AS of_hadm, y.hadm_id, date_diff('microsecond', x.dischtime, y.admittime) / 86400000000.0 AS days
    FROM admissions x JOIN admissions y
        ON y.subject_id = x.subject_id AND y.hadm_id <> x.hadm_id AND y.admittime >= x.dischtime
    QUALIFY row_number() OVER (PARTITION BY x.hadm_id ORDER BY y.admittime, y.hadm_id) = 1) n ON n.of_hadm = a.hadm_id
WHERE a.deathtime IS NULL AND a.dischtime >= a.admittime
