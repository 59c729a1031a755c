-- Every dose of a registered child with the next date of its labelled step.
WITH lab AS (
  SELECT vaccine_id, dose_number, arg_min_null(min_interval_days, id_scheme) AS iv
  FROM schedule_steps GROUP BY vaccine_id, dose_number
)
SELECT d.record_id, d.patient_id, d.vaccine_id,
       coalesce(v.name, 'Vacuna desconocida') AS vaccine_name,
       d.dose_applied, d.applied_date,
       CASE WHEN s.worker_id IS NULL THEN 'N/A' ELSE concat_ws(' ', s.name, s.lastname) END AS clinician,
       CASE WHEN lab.iv IS NOT NULL AND lab.iv <> 0 THEN CAST(d.applied_date + lab.iv AS DATE) END AS next_date
FROM doses d
LEFT JOIN vaccines v ON v.id_vaccine = d.vaccine_id
LEFT JOIN staff s ON s.worker_id = d.worker_id
LEFT JOIN lab ON lab.vaccine_id = d.vaccine_id AND lab.dose_number = d.dose_applied
WHERE d.patient_id IN (SELECT patient_id FROM patients)
