-- view: cohort_staging
-- Subjects remaining after each cohort condition, in filter order.
WITH c AS (SELECT
    count(*) AS n0,
    count(*) FILTER (WHERE coalesce(age > 0, false)) AS n1,
    count(*) FILTER (WHERE coalesce(age > 0, false) AND first_admission_id IS NOT NULL) AS n2,
    count(*) FILTER (WHERE coalesce(age > 0, false) AND first_admission_id IS NOT NULL AND chartevents_count > 0) AS n3,
    count(*) FILTER (WHERE coalesce(age > 0, false) AND first_admission_id IS NOT NULL AND chartevents_count > 0 AND labevents_count > 0) AS n4,
    count(*) FILTER (WHERE coalesce(age > 0, false) AND first_admission_id IS NOT NULL AND chartevents_count > 0 AND labevents_count > 0 AND diagnoses_count > 0) AS n5,
    count(*) FILTER (WHERE coalesce(age > 0, false) AND first_admission_id IS NOT NULL AND chartevents_count > 0 AND labevents_count > 0 AND diagnoses_count > 0 AND coalesce(time_spent < INTERVAL 60 DAY, false)) AS n6
  FROM cohort_staging)
SELECT * FROM (
  SELECT 1 AS step, 'age' AS condition, n1 AS remaining, n0 - n1 AS removed FROM c
  UNION ALL SELECT 2, 'admission', n2, n1 - n2 FROM c
  UNION ALL SELECT 3, 'chart', n3, n2 - n3 FROM c
  UNION ALL SELECT 4, 'lab', n4, n3 - n4 FROM c
  UNION ALL SELECT 5, 'diagnoses', n5, n4 - n5 FROM c
  UNION ALL SELECT 6, 'stay', n6, n5 - n6 FROM c)
