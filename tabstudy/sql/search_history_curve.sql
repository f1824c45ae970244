-- Best mean fold score of the guided search so far, per trial, half 1, starting from 0.
WITH u AS (SELECT DISTINCT run_id, target, half, iteration AS set_index, k + 1 AS cv,
             CASE k WHEN 0 THEN split0_test_score WHEN 1 THEN split1_test_score WHEN 2 THEN split2_test_score ELSE split3_test_score END AS auc
           FROM search_trials, (SELECT range AS k FROM range(4)) WHERE half = 1),
t AS (SELECT run_id, target, set_index, avg(CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END) AS score FROM u GROUP BY ALL)
SELECT run_id, target, CAST(row_number() OVER (PARTITION BY run_id, target ORDER BY set_index) AS INTEGER) AS step,
       greatest(0.0, coalesce(max(score) OVER (PARTITION BY run_id, target ORDER BY set_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0)) AS best
FROM t
