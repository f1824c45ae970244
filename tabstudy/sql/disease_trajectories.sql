-- Ordered pairs of diagnosis categories by the admissions at which they start.
WITH visits AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS nth,
           count(*) OVER (PARTITION BY subject_id) AS n_visits FROM admissions),
codes AS (
    SELECT subject_id, hadm_id, icd_version, upper(replace(replace(icd_code, ' ', ''), '.', '')) AS code FROM diagnoses_icd),
starts AS (
    SELECT v.subject_id, c.icd_version || '-' || c.code[1:3] AS category, min(v.nth) AS nth,
           min(v.admittime) AS at, any_value(v.n_visits) AS n_visits
    FROM visits v JOIN codes c ON c.subject_id = v.subject_id AND c.hadm_id = v.hadm_id
    WHERE c.code <> '' GROUP BY ALL),
pairs AS (
    SELECT x.category AS earlier, y.category AS later, count(*) FILTER (WHERE y.nth > x.nth) AS n_followed,
           count(*) FILTER (WHERE y.nth < x.nth) AS n_reversed,
           count(*) FILTER (WHERE y.nth <= x.nth AND x.nth < x.n_visits) AS n_had,
           avg(date_diff('microsecond', x.at, y.at)) FILTER (WHERE y.nth > x.nth) / 86400000000.0 AS mean_days
    FROM starts x JOIN starts y ON x.subject_id = y.subject_id AND x.category <> y.category GROUP BY ALL),
open AS (SELECT category, count(*) AS n FROM starts WHERE nth < n_visits GROUP BY category)
SELECT earlier, later, n_followed, n_reversed, n - n_had AS n_at_risk, n_followed / (n - n_had) AS share, mean_days
FROM pairs JOIN open ON category = earlier WHERE n_followed > 0
