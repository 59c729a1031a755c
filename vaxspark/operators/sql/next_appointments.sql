-- Unfinished pairs whose next dose falls due on or after 2025-07-01.
WITH seq AS (
  SELECT vaccine_id, dose_number, min_interval_days,
         row_number() OVER (PARTITION BY vaccine_id ORDER BY ideal_age_months, id_scheme) AS pos
  FROM schedule_steps
), p AS (
  SELECT patient_id, vaccine_id, count(*) AS n, max(applied_date) AS last_date
  FROM doses
  WHERE patient_id IN (SELECT patient_id FROM patients) AND vaccine_id IN (SELECT id_vaccine FROM vaccines)
  GROUP BY patient_id, vaccine_id
)
SELECT p.patient_id, concat_ws(' ', pt.first_name, pt.last_name) AS patient_name,
       p.vaccine_id, v.name AS vaccine_name, seq.dose_number AS next_dose,
       CAST(p.last_date + coalesce(seq.min_interval_days, 0) AS DATE) AS appointment_date,
       'Cita programable/existente' AS status
FROM p JOIN seq ON seq.vaccine_id = p.vaccine_id AND seq.pos = p.n + 1
JOIN patients pt ON pt.patient_id = p.patient_id
JOIN vaccines v ON v.id_vaccine = p.vaccine_id
WHERE CAST(p.last_date + coalesce(seq.min_interval_days, 0) AS DATE) >= DATE '2025-07-01'
