-- Use of every (vaccine, lot).
SELECT vaccine_id, lot_number, count(*) AS doses_applied, count(DISTINCT patient_id) AS unique_patients,
       min(applied_date) AS first_date, max(applied_date) AS last_date,
       count(DISTINCT CASE WHEN clinic_location <> '' THEN clinic_location END) AS clinics
FROM doses WHERE vaccine_id IS NOT NULL AND lot_number IS NOT NULL
GROUP BY vaccine_id, lot_number
