-- Appointments due from 2025-07-01 for seven days with the first guardian's contact.
WITH seq AS (
  SELECT vaccine_id, dose_number, min_interval_days,
         row_number() OVER (PARTITION BY vaccine_id ORDER BY ideal_age_months, id_scheme) AS pos
  FROM schedule_steps
), p AS (
  SELECT patient_id, vaccine_id, count(*) AS n, max(applied_date) AS last_date
  FROM doses
  WHERE patient_id IN (SELECT patient_id FROM patients) AND vaccine_id IN (SELECT id_vaccine FROM vaccines)
  GROUP BY patient_id, vaccine_id
), due AS (
  SELECT p.patient_id, p.vaccine_id, seq.dose_number AS next_dose,
         CAST(p.last_date + coalesce(seq.min_interval_days, 0) AS DATE) AS appointment_date
  FROM p JOIN seq ON seq.vaccine_id = p.vaccine_id AND seq.pos = p.n + 1
), f AS (
  SELECT patient_id, arg_min_null(guardian_id, relation_id) AS guardian_id
  FROM guardianships WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT due.patient_id, concat_ws(' ', pt.first_name, pt.last_name) AS patient_name, due.vaccine_id,
       v.name AS vaccine_name, due.next_dose, due.appointment_date,
       CASE WHEN g.guardian_id IS NULL THEN 'Sin tutor' ELSE concat_ws(' ', g.name, g.lastname) END AS guardian,
       CASE WHEN g.guardian_id IS NULL OR g.number IS NULL OR g.number = 0 THEN 'Sin teléfono'
            ELSE CAST(g.number AS VARCHAR) END AS contact
FROM due JOIN patients pt ON pt.patient_id = due.patient_id
JOIN vaccines v ON v.id_vaccine = due.vaccine_id
LEFT JOIN f ON f.patient_id = due.patient_id
LEFT JOIN guardians g ON g.guardian_id = f.guardian_id
WHERE due.appointment_date >= DATE '2025-07-01' AND due.appointment_date < DATE '2025-07-08'
