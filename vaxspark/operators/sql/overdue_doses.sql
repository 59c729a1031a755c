-- Unfinished pairs whose next dose fell due before 2025-07-01.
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
         CAST(p.last_date + coalesce(seq.min_interval_days, 0) AS DATE) AS due_date
  FROM p JOIN seq ON seq.vaccine_id = p.vaccine_id AND seq.pos = p.n + 1
)
SELECT patient_id, vaccine_id, next_dose, due_date,
       CAST(date_diff('day', due_date, DATE '2025-07-01') AS INTEGER) AS days_overdue
FROM due WHERE due_date < DATE '2025-07-01'
