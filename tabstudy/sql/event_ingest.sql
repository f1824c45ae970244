-- Distinct valid chart, lab and output rows in one layout, with their number of copies.
WITH ch AS (SELECT subject_id, hadm_id, itemid, charttime, storetime, valuenum AS v, count(*) AS n_copies FROM chartevents
            GROUP BY subject_id, hadm_id, stay_id, charttime, storetime, itemid, value, valuenum, valueuom, warning),
lb AS (SELECT subject_id, hadm_id, itemid, charttime, storetime, valuenum AS v, count(*) AS n_copies FROM labevents
       GROUP BY labevent_id, subject_id, hadm_id, specimen_id, itemid, charttime, storetime, value, valuenum, valueuom,
                ref_range_lower, ref_range_upper, flag, priority, comments),
op AS (SELECT subject_id, hadm_id, itemid, charttime, storetime, value AS v, count(*) AS n_copies FROM outputevents
       GROUP BY subject_id, hadm_id, stay_id, charttime, storetime, itemid, value, valueuom),
u AS (SELECT 'chart' AS source, * FROM ch UNION ALL SELECT 'lab', * FROM lb UNION ALL SELECT 'output', * FROM op)
SELECT source, subject_id, hadm_id, itemid, charttime, storetime,
       CASE WHEN v::varchar ILIKE '%nan%' THEN NULL ELSE v END AS valuenum,
       coalesce(storetime > charttime + INTERVAL 24 HOUR, false) AS late, n_copies
FROM u WHERE subject_id IS NOT NULL AND itemid IS NOT NULL AND charttime IS NOT NULL
