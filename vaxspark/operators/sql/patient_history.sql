-- Every child's doses, numbered newest first.
SELECT d.patient_id, d.record_id, coalesce(v.name, 'Desconocida') AS vaccine, d.dose_applied AS dose, d.applied_date,
       CAST(row_number() OVER (PARTITION BY d.patient_id ORDER BY d.applied_date DESC, d.record_id DESC) AS INTEGER) AS seq
FROM doses d LEFT JOIN vaccines v ON v.id_vaccine = d.vaccine_id
WHERE d.patient_id IS NOT NULL
