-- view: cohort_staging
-- view: cohort_members
-- Measured predictors of the wide table in long form (subject_id, column_name, value), non-null cells only.
WITH keys AS (SELECT subject_id, first_admission_id AS hadm_id FROM cohort_members),
ch AS (SELECT c.subject_id, c.itemid, c.charttime, c.storetime, CASE WHEN c.valuenum::varchar ILIKE '%nan%' THEN NULL ELSE c.valuenum END AS v
       FROM chartevents c JOIN keys k ON c.subject_id = k.subject_id AND c.hadm_id = k.hadm_id),
lb AS (SELECT l.subject_id, l.itemid, CASE WHEN l.valuenum::varchar ILIKE '%nan%' THEN NULL ELSE l.valuenum END AS v
       FROM labevents l JOIN keys k ON l.subject_id = k.subject_id AND l.hadm_id = k.hadm_id),
firsts AS (SELECT subject_id, 'first_' || itemid AS column_name, first(v ORDER BY charttime, storetime NULLS LAST, v NULLS LAST) AS value
           FROM ch WHERE itemid IN (226512, 226730) GROUP BY subject_id, itemid),
chart_items AS (SELECT * FROM ch WHERE itemid IN (227073, 220546, 227457, 227465, 227466, 220045, 223761, 220179, 220180, 223900, 223901,
                223791, 220210, 224054, 224055, 224056, 224057, 224058, 224059, 220739, 220228, 226253, 225624, 223834, 220277)),
lab_items AS (SELECT * FROM lb WHERE itemid IN (50818, 50820, 50821, 50960, 51221, 51222, 50970, 50971, 51491, 50983, 50861, 50863, 51248,
              51249, 51250, 50868, 50878, 51006, 51265, 50882, 50885, 50893, 51277, 51279, 50902, 50912, 51301, 50802, 50931, 50804, 50813)),
aggs AS (SELECT subject_id, itemid, min(v) AS mn, avg(v) AS av, max(v) AS mx FROM (SELECT subject_id, itemid, v FROM chart_items UNION ALL SELECT * FROM lab_items) GROUP BY ALL)
SELECT * FROM (
  SELECT subject_id, column_name, value FROM firsts
  UNION ALL SELECT subject_id, 'min_' || itemid, mn FROM aggs
  UNION ALL SELECT subject_id, 'avg_' || itemid, av FROM aggs
  UNION ALL SELECT subject_id, 'max_' || itemid, mx FROM aggs
) WHERE value IS NOT NULL
