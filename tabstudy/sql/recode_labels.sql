-- view: mean_score
-- Mean scores with readable disease names.
SELECT m.run_id, m.experiment, m.set_index, m.target, m.half, m.budget, m.auc_mean, l.label
FROM mean_score m LEFT JOIN (VALUES
  ('hypotension_diagnosed', 'hypotension'), ('anemia_diagnosed', 'anemia'), ('purpura_diagnosed', 'purpura'),
  ('respiratory_diagnosed', 'respiratory diseases'), ('hypertensive_diagnosed', 'hypertension'),
  ('lipoid_diagnosed', 'lipoid disorders'), ('diabetes_diagnosed', 'diabetes'), ('overweight_diagnosed', 'obesity'),
  ('alcohol_diagnosed', 'alcohol dependence'), ('atrial_diagnosed', 'atrial fibrillation'),
  ('ischematic_diagnosed', 'ischematic diseases'), ('heart_diagnosed', 'heart failure')) l(target, label)
ON m.target = l.target
