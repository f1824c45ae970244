-- Per (admission, item) statistics of distinct chart rows.
WITH d AS (SELECT DISTINCT * FROM chartevents),
v AS (SELECT *, CASE WHEN valuenum::varchar ILIKE '%nan%' THEN NULL ELSE valuenum END AS x FROM d)
SELECT hadm_id, itemid, min(subject_id) AS subject_id, count(*) AS n_rows, count(x) AS n_values, min(x) AS min_value,
       avg(x) AS avg_value, max(x) AS max_value, max(charttime) AS last_charttime
FROM v GROUP BY hadm_id, itemid
