-- Stays under way when a sample without a stay was taken.
WITH samples AS (
    SELECT 'lab' AS source, labevent_id AS event_id, subject_id, charttime, NULL::timestamp AS chartdate
    FROM labevents WHERE hadm_id IS NULL
    UNION ALL
    SELECT 'culture', microevent_id, subject_id, charttime, chartdate FROM microbiologyevents WHERE hadm_id IS NULL)
SELECT s.source, s.event_id, any_value(s.subject_id) AS subject_id, count(a.hadm_id)::int AS n_matches,
       first(a.hadm_id ORDER BY a.admittime DESC, a.hadm_id) AS linked_hadm_id
FROM samples s LEFT JOIN admissions a ON a.subject_id = s.subject_id AND a.dischtime >= a.admittime AND
    CASE WHEN s.charttime IS NOT NULL THEN s.charttime BETWEEN a.admittime AND a.dischtime
         ELSE s.chartdate::date BETWEEN a.admittime::date AND a.dischtime::date END
GROUP BY s.source, s.event_id
