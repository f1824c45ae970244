-- Values whose thousandth is nearer to the item's median than they are.
WITH rows AS (SELECT *, count(*) AS n_copies FROM chartevents WHERE isfinite(valuenum) GROUP BY ALL),
medians AS (SELECT itemid, median(valuenum) AS median_value FROM rows GROUP BY itemid)
SELECT subject_id, hadm_id, itemid, charttime, storetime, valuenum, median_value, valuenum / 1000 AS mended, n_copies
FROM rows JOIN medians USING (itemid) WHERE median_value > 0 AND valuenum > median_value * sqrt(1000)
