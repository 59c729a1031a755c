-- Dose log figures on 2025-07-01.
SELECT (SELECT count(*) FROM doses d
        WHERE d.patient_id IN (SELECT patient_id FROM patients)
          AND d.vaccine_id IN (SELECT id_vaccine FROM vaccines)) AS total_applications,
       (SELECT count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) FROM doses) AS total_patients_attended,
       (SELECT count(DISTINCT vaccine_id) + max(CASE WHEN vaccine_id IS NULL THEN 1 ELSE 0 END) FROM doses) AS total_unique_vaccines,
       (SELECT count(*) FROM doses WHERE applied_date = DATE '2025-07-01') AS applications_today
