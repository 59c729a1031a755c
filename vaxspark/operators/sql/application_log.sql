-- The dose log with a next date by the pair's dose count.
WITH seq AS (
  SELECT vaccine_id, min_interval_days,
         row_number() OVER (PARTITION BY vaccine_id ORDER BY ideal_age_months, id_scheme) AS pos
  FROM schedule_steps
), d AS (
  SELECT d.*, count(*) OVER (PARTITION BY d.patient_id, d.vaccine_id) AS n
  FROM doses d
  WHERE d.patient_id IN (SELECT patient_id FROM patients) AND d.vaccine_id IN (SELECT id_vaccine FROM vaccines)
)
SELECT d.record_id, d.patient_id, concat_ws(' ', p.first_name, p.last_name) AS patient_name,
       d.vaccine_id, v.name AS vaccine_name,
       CASE WHEN d.dose_applied IS NULL OR d.dose_applied = '' THEN 'N/A' ELSE d.dose_applied END AS dose,
       d.applied_date,
       CASE WHEN s.worker_id IS NULL THEN 'N/A' ELSE 'Dr. ' || concat_ws(' ', s.name, s.lastname) END AS doctor,
       nullif(d.lot_number, '') AS notes,
       CASE WHEN seq.min_interval_days IS NOT NULL AND seq.min_interval_days <> 0
            THEN CAST(d.applied_date + seq.min_interval_days AS DATE) END AS next_date
FROM d JOIN patients p ON p.patient_id = d.patient_id
JOIN vaccines v ON v.id_vaccine = d.vaccine_id
LEFT JOIN seq ON seq.vaccine_id = d.vaccine_id AND seq.pos = d.n + 1
LEFT JOIN staff s ON s.worker_id = d.worker_id
