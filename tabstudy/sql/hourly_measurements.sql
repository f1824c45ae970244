-- view: cohort_staging
-- view: cohort_members
-- Hourly grid of each first admission's measurements, last value carried forward.
WITH stays AS (
    SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime,
           CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 3600000000.0) AS INTEGER) AS last_hour
    FROM admissions a JOIN cohort_members c ON c.subject_id = a.subject_id AND c.first_admission_id = a.hadm_id),
events AS (
    SELECT 'chart' AS source, subject_id, hadm_id, itemid, charttime, valuenum FROM (SELECT DISTINCT * FROM chartevents)
    UNION ALL
    SELECT 'lab', subject_id, hadm_id, itemid, charttime, valuenum FROM (SELECT DISTINCT * FROM labevents)),
measured AS (
    SELECT s.hadm_id, s.subject_id, source, itemid, last_hour,
           CAST(floor(date_diff('microsecond', admittime, charttime) / 3600000000.0) AS INTEGER) AS hour,
           count(*) AS n, avg(valuenum) AS value
    FROM events e JOIN stays s ON s.subject_id = e.subject_id AND s.hadm_id = e.hadm_id
    WHERE charttime BETWEEN admittime AND dischtime AND valuenum IS NOT NULL AND valuenum::varchar NOT ILIKE '%nan%'
    GROUP BY ALL),
grid AS (
    SELECT hadm_id, source, itemid, unnest(range(min(hour), any_value(last_hour) + 1)) AS hour
    FROM measured GROUP BY hadm_id, source, itemid)
SELECT g.hadm_id, m.subject_id, g.source, g.itemid, CAST(g.hour AS INTEGER) AS hour,
       CAST(CASE WHEN m.hour = g.hour THEN m.n ELSE 0 END AS BIGINT) AS n_values, m.value,
       CAST(g.hour - m.hour AS INTEGER) AS hours_since
FROM grid g ASOF JOIN measured m
  ON m.hadm_id = g.hadm_id AND m.source = g.source AND m.itemid = g.itemid AND m.hour <= g.hour
