-- Every picker list: children newest first, and children, vaccines and staff by name.
SELECT 'patient_recent' AS entity, patient_id AS id, first_name AS name,
       CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, patient_id DESC) AS INTEGER) AS seq
FROM patients
UNION ALL
SELECT 'patient', patient_id, first_name,
       CAST(row_number() OVER (ORDER BY first_name ASC NULLS LAST, patient_id) AS INTEGER)
FROM patients
UNION ALL
SELECT 'vaccine', id_vaccine, name,
       CAST(row_number() OVER (ORDER BY name ASC NULLS LAST, id_vaccine) AS INTEGER)
FROM vaccines
UNION ALL
SELECT 'staff', worker_id, name,
       CAST(row_number() OVER (ORDER BY name ASC NULLS LAST, worker_id) AS INTEGER)
FROM staff
