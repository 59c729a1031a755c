-- Unrecorded step labels of every child and scheduled catalogued vaccine.
WITH req AS (
  SELECT s.vaccine_id, v.name AS vaccine,
         list(s.dose_number ORDER BY s.ideal_age_months, s.id_scheme) AS required
  FROM schedule_steps s JOIN vaccines v ON v.id_vaccine = s.vaccine_id
  GROUP BY s.vaccine_id, v.name
), rec AS (
  SELECT patient_id, vaccine_id, count(*) AS n, list(DISTINCT dose_applied) FILTER (WHERE dose_applied IS NOT NULL) AS labels
  FROM doses WHERE patient_id IS NOT NULL AND vaccine_id IS NOT NULL
  GROUP BY patient_id, vaccine_id
), g AS (
  SELECT p.patient_id, req.vaccine_id, req.vaccine, req.required,
         coalesce(rec.n, 0) AS n,
         list_filter(req.required, lambda x: NOT list_contains(coalesce(rec.labels, []), x)) AS miss
  FROM patients p CROSS JOIN req
  LEFT JOIN rec ON rec.patient_id = p.patient_id AND rec.vaccine_id = req.vaccine_id
)
SELECT patient_id, vaccine_id, vaccine, CAST(len(required) AS INTEGER) AS required_doses, n AS applied_doses,
       CAST(len(miss) AS INTEGER) AS missing_doses, miss AS missing_dose_numbers
FROM g WHERE len(miss) > 0
