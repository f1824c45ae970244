-- Mean top-50 overlap between distinct targets for every pair of (half, budget) cells;
-- experiment_2 counts as budget 172. Pairs are listed explicitly here.
WITH d AS (SELECT DISTINCT * FROM fold_scores WHERE experiment IN ('experiment_2', 'experiment_3') AND set_index <> 999),
m AS (SELECT run_id, target, half, CASE WHEN experiment = 'experiment_2' THEN 172 ELSE budget END AS budget, set_index,
             avg(CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END) AS auc_mean
      FROM d GROUP BY run_id, target, half, 4, set_index, experiment),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, half, budget, target ORDER BY round(auc_mean, 10) DESC, set_index) AS rk
      FROM m WHERE auc_mean IS NOT NULL) WHERE rk <= 50),
p AS (SELECT DISTINCT run_id, half, budget, target FROM m),
inter AS (SELECT x.run_id, x.half AS ha, x.budget AS ba, x.target AS ta, y.half AS hb, y.budget AS bb, y.target AS tb, count(*) AS n
          FROM t x JOIN t y ON x.run_id = y.run_id AND x.set_index = y.set_index AND x.target <> y.target GROUP BY ALL),
pairs AS (SELECT a.run_id, a.half AS ha, a.budget AS ba, a.target AS ta, b.half AS hb, b.budget AS bb, b.target AS tb
          FROM p a JOIN p b ON a.run_id = b.run_id AND a.target <> b.target),
cell AS (SELECT pairs.run_id, ha, ba, hb, bb, avg(coalesce(inter.n, 0)) AS mean_overlap
         FROM pairs LEFT JOIN inter USING (run_id, ha, ba, ta, hb, bb, tb) GROUP BY ALL),
grid AS (SELECT r.run_id, h1.h AS half_a, b1.b AS budget_a, h2.h AS half_b, b2.b AS budget_b
         FROM (SELECT DISTINCT run_id FROM fold_scores) r, (VALUES (1), (2)) h1(h), (VALUES (10), (20), (50), (100), (172)) b1(b),
              (VALUES (1), (2)) h2(h), (VALUES (10), (20), (50), (100), (172)) b2(b))
SELECT g.run_id, CAST(g.half_a AS INTEGER) AS half_a, CAST(g.budget_a AS INTEGER) AS budget_a,
       CAST(g.half_b AS INTEGER) AS half_b, CAST(g.budget_b AS INTEGER) AS budget_b, c.mean_overlap
FROM grid g LEFT JOIN cell c ON c.run_id = g.run_id AND c.ha = g.half_a AND c.ba = g.budget_a AND c.hb = g.half_b AND c.bb = g.budget_b
