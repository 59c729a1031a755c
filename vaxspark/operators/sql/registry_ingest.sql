-- Every violation of a declared constraint of the registry tables.
SELECT 'patients' AS "table", 'required' AS rule, 'first_name' AS "column", CAST(patient_id AS VARCHAR) AS row_key FROM patients WHERE first_name IS NULL
UNION ALL
SELECT 'patients' AS "table", 'required' AS rule, 'last_name' AS "column", CAST(patient_id AS VARCHAR) AS row_key FROM patients WHERE last_name IS NULL
UNION ALL
SELECT 'patients' AS "table", 'required' AS rule, 'birth_date' AS "column", CAST(patient_id AS VARCHAR) AS row_key FROM patients WHERE birth_date IS NULL
UNION ALL
SELECT 'vaccines' AS "table", 'required' AS rule, 'name' AS "column", CAST(id_vaccine AS VARCHAR) AS row_key FROM vaccines WHERE name IS NULL
UNION ALL
SELECT 'schedule_steps' AS "table", 'required' AS rule, 'dose_number' AS "column", CAST(id_scheme AS VARCHAR) AS row_key FROM schedule_steps WHERE dose_number IS NULL
UNION ALL
SELECT 'schedule_steps' AS "table", 'required' AS rule, 'ideal_age_months' AS "column", CAST(id_scheme AS VARCHAR) AS row_key FROM schedule_steps WHERE ideal_age_months IS NULL
UNION ALL
SELECT 'doses' AS "table", 'required' AS rule, 'applied_date' AS "column", CAST(record_id AS VARCHAR) AS row_key FROM doses WHERE applied_date IS NULL
UNION ALL
SELECT 'patients', 'length', 'first_name', CAST(patient_id AS VARCHAR) FROM patients WHERE length(first_name) > 100
UNION ALL
SELECT 'patients', 'length', 'last_name', CAST(patient_id AS VARCHAR) FROM patients WHERE length(last_name) > 100
UNION ALL
SELECT 'patients', 'length', 'blood_type', CAST(patient_id AS VARCHAR) FROM patients WHERE length(blood_type) > 3
UNION ALL
SELECT 'patients', 'length', 'gender', CAST(patient_id AS VARCHAR) FROM patients WHERE length(gender) > 10
UNION ALL
SELECT 'patients', 'length', 'nfc_token', CAST(patient_id AS VARCHAR) FROM patients WHERE length(nfc_token) > 50
UNION ALL
SELECT 'guardians', 'length', 'name', CAST(guardian_id AS VARCHAR) FROM guardians WHERE length(name) > 50
UNION ALL
SELECT 'guardians', 'length', 'lastname', CAST(guardian_id AS VARCHAR) FROM guardians WHERE length(lastname) > 50
UNION ALL
SELECT 'guardians', 'length', 'curp', CAST(guardian_id AS VARCHAR) FROM guardians WHERE length(curp) > 18
UNION ALL
SELECT 'guardians', 'length', 'mail', CAST(guardian_id AS VARCHAR) FROM guardians WHERE length(mail) > 100
UNION ALL
SELECT 'guardians', 'length', 'address', CAST(guardian_id AS VARCHAR) FROM guardians WHERE length(address) > 200
UNION ALL
SELECT 'guardians', 'length', 'estado_civil', CAST(guardian_id AS VARCHAR) FROM guardians WHERE length(estado_civil) > 50
UNION ALL
SELECT 'staff', 'length', 'name', CAST(worker_id AS VARCHAR) FROM staff WHERE length(name) > 50
UNION ALL
SELECT 'staff', 'length', 'lastname', CAST(worker_id AS VARCHAR) FROM staff WHERE length(lastname) > 100
UNION ALL
SELECT 'staff', 'length', 'role', CAST(worker_id AS VARCHAR) FROM staff WHERE length(role) > 20
UNION ALL
SELECT 'staff', 'length', 'mail', CAST(worker_id AS VARCHAR) FROM staff WHERE length(mail) > 100
UNION ALL
SELECT 'staff', 'length', 'curp', CAST(worker_id AS VARCHAR) FROM staff WHERE length(curp) > 18
UNION ALL
SELECT 'staff', 'length', 'address', CAST(worker_id AS VARCHAR) FROM staff WHERE length(address) > 250
UNION ALL
SELECT 'vaccines', 'length', 'name', CAST(id_vaccine AS VARCHAR) FROM vaccines WHERE length(name) > 100
UNION ALL
SELECT 'vaccines', 'length', 'manufacturer', CAST(id_vaccine AS VARCHAR) FROM vaccines WHERE length(manufacturer) > 100
UNION ALL
SELECT 'schedule_steps', 'length', 'dose_number', CAST(id_scheme AS VARCHAR) FROM schedule_steps WHERE length(dose_number) > 50
UNION ALL
SELECT 'doses', 'length', 'dose_applied', CAST(record_id AS VARCHAR) FROM doses WHERE length(dose_applied) > 50
UNION ALL
SELECT 'doses', 'length', 'lot_number', CAST(record_id AS VARCHAR) FROM doses WHERE length(lot_number) > 50
UNION ALL
SELECT 'doses', 'length', 'clinic_location', CAST(record_id AS VARCHAR) FROM doses WHERE length(clinic_location) > 100
UNION ALL
SELECT 'beacons', 'length', 'uuid', CAST(id_beacon AS VARCHAR) FROM beacons WHERE length(uuid) > 36
UNION ALL
SELECT 'beacons', 'length', 'lugar', CAST(id_beacon AS VARCHAR) FROM beacons WHERE length(lugar) > 100
UNION ALL
SELECT 'beacons', 'length', 'estado', CAST(id_beacon AS VARCHAR) FROM beacons WHERE length(estado) > 10
UNION ALL
SELECT 'patients', 'allowed', 'blood_type', CAST(patient_id AS VARCHAR) FROM patients WHERE blood_type IS NOT NULL AND blood_type NOT IN ('A+','A-','B+','B-','AB+','AB-','O+','O-')
UNION ALL
SELECT 'patients', 'allowed', 'gender', CAST(patient_id AS VARCHAR) FROM patients WHERE gender IS NOT NULL AND gender NOT IN ('Masculino','Femenino')
UNION ALL
SELECT 'staff', 'allowed', 'role', CAST(worker_id AS VARCHAR) FROM staff WHERE role IS NOT NULL AND role NOT IN ('Administrador','Almacen','Enfermero')
UNION ALL
SELECT 'beacons', 'allowed', 'estado', CAST(id_beacon AS VARCHAR) FROM beacons WHERE estado IS NOT NULL AND estado NOT IN ('Online','Offline')
UNION ALL
SELECT 'patients', 'unique', 'nfc_token', CAST(patient_id AS VARCHAR) FROM patients WHERE nfc_token IN (SELECT nfc_token FROM patients WHERE nfc_token IS NOT NULL GROUP BY nfc_token HAVING count(*) > 1)
UNION ALL
SELECT 'guardians', 'unique', 'curp', CAST(guardian_id AS VARCHAR) FROM guardians WHERE curp IN (SELECT curp FROM guardians WHERE curp IS NOT NULL GROUP BY curp HAVING count(*) > 1)
UNION ALL
SELECT 'staff', 'unique', 'mail', CAST(worker_id AS VARCHAR) FROM staff WHERE mail IN (SELECT mail FROM staff WHERE mail IS NOT NULL GROUP BY mail HAVING count(*) > 1)
UNION ALL
SELECT 'guardianships', 'foreign', 'patient_id', CAST(relation_id AS VARCHAR) FROM guardianships WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'guardianships', 'foreign', 'guardian_id', CAST(relation_id AS VARCHAR) FROM guardianships WHERE guardian_id IS NOT NULL AND guardian_id NOT IN (SELECT guardian_id FROM guardians WHERE guardian_id IS NOT NULL)
UNION ALL
SELECT 'schedule_steps', 'foreign', 'vaccine_id', CAST(id_scheme AS VARCHAR) FROM schedule_steps WHERE vaccine_id IS NOT NULL AND vaccine_id NOT IN (SELECT id_vaccine FROM vaccines WHERE id_vaccine IS NOT NULL)
UNION ALL
SELECT 'doses', 'foreign', 'patient_id', CAST(record_id AS VARCHAR) FROM doses WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'doses', 'foreign', 'vaccine_id', CAST(record_id AS VARCHAR) FROM doses WHERE vaccine_id IS NOT NULL AND vaccine_id NOT IN (SELECT id_vaccine FROM vaccines WHERE id_vaccine IS NOT NULL)
UNION ALL
SELECT 'doses', 'foreign', 'worker_id', CAST(record_id AS VARCHAR) FROM doses WHERE worker_id IS NOT NULL AND worker_id NOT IN (SELECT worker_id FROM staff WHERE worker_id IS NOT NULL)
UNION ALL
SELECT 'beacons', 'foreign', 'patient_id', CAST(id_beacon AS VARCHAR) FROM beacons WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
