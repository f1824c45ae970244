-- Configurations ranked by summed raw outside-task score.
WITH s AS (SELECT set_index, sum(auc) AS score, count(*) AS n_tasks FROM external_scores WHERE auc::varchar NOT ILIKE '%nan%' AND auc IS NOT NULL GROUP BY set_index)
SELECT CAST(row_number() OVER (ORDER BY round(score, 10) DESC, set_index) AS INTEGER) AS rank, set_index, score, n_tasks FROM s
