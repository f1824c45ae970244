-- Per (source, admission, item) statistics of chart and lab values.
WITH r AS (
  SELECT 'chart' AS source, subject_id, hadm_id, itemid, charttime, storetime,
         CASE WHEN valuenum::varchar ILIKE '%nan%' THEN NULL ELSE valuenum END AS v FROM chartevents
  UNION ALL
  SELECT 'lab', subject_id, hadm_id, itemid, charttime, storetime,
         CASE WHEN valuenum::varchar ILIKE '%nan%' THEN NULL ELSE valuenum END FROM labevents WHERE hadm_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY source, hadm_id, itemid ORDER BY charttime, storetime NULLS LAST, v NULLS LAST) AS rn FROM r)
SELECT source, hadm_id, itemid, min(subject_id) AS subject_id, count(*) AS n_rows, count(v) AS n_values,
       min(v) AS min_value, avg(v) AS avg_value, max(v) AS max_value, min(charttime) AS first_time,
       first(v ORDER BY rn) AS first_value
FROM o GROUP BY source, hadm_id, itemid
