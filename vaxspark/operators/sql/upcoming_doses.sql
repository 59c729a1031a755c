-- Dose history rows whose labelled next date is after 2025-07-01.
WITH lab AS (
  SELECT vaccine_id, dose_number, arg_min_null(min_interval_days, id_scheme) AS iv
  FROM schedule_steps GROUP BY vaccine_id, dose_number
), h AS (
  SELECT d.record_id, d.patient_id, coalesce(v.name, 'Vacuna desconocida') AS vaccine_name, d.dose_applied,
         CASE WHEN lab.iv IS NOT NULL AND lab.iv <> 0 THEN CAST(d.applied_date + lab.iv AS DATE) END AS next_date
  FROM doses d
  LEFT JOIN vaccines v ON v.id_vaccine = d.vaccine_id
  LEFT JOIN lab ON lab.vaccine_id = d.vaccine_id AND lab.dose_number = d.dose_applied
  WHERE d.patient_id IN (SELECT patient_id FROM patients)
)
SELECT * FROM h WHERE next_date > DATE '2025-07-01'
