SELECT 'report_kpis' AS function, * FROM (
-- Headline figures of 2024 with zones published from 10 distinct children.
WITH d AS (
  SELECT * FROM doses WHERE applied_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), s AS (
  SELECT vaccine_id, dose_number, arg_min_null(ideal_age_months, id_scheme) AS ideal
  FROM schedule_steps GROUP BY vaccine_id, dose_number
), dl AS (
  SELECT CASE WHEN s.vaccine_id IS NULL THEN NULL
         ELSE greatest(date_diff('day', CAST(p.birth_date + to_months(s.ideal) AS DATE), d.applied_date), 0)
         END AS delay
  FROM d JOIN patients p ON p.patient_id = d.patient_id
  LEFT JOIN s ON s.vaccine_id = d.vaccine_id AND s.dose_number = coalesce(d.dose_applied, '')
), z AS (
  SELECT clinic_location FROM d WHERE clinic_location <> ''
  GROUP BY clinic_location HAVING count(DISTINCT patient_id) >= 10
), f AS (
  SELECT (SELECT count(*) FROM d) AS total,
         (SELECT count(*) FROM patients) AS target,
         (SELECT count(DISTINCT patient_id) FROM d) AS reached,
         (SELECT sum(delay) FROM dl) AS dsum,
         (SELECT count(delay) FROM dl) AS dn,
         (SELECT count(*) FROM z) AS zones
)
SELECT total AS total_doses_applied,
       target AS target_population,
       reached AS reached_population,
       CAST(CASE WHEN target = 0 THEN 0
            ELSE CAST((reached * 20000 + target) // (2 * target) AS DECIMAL(18,0)) / 100 END AS DECIMAL(8,2)) AS coverage_percent,
       CAST(CASE WHEN dn = 0 THEN 0
            ELSE CAST((dsum * 200 + dn) // (2 * dn) AS DECIMAL(18,0)) / 100 END AS DECIMAL(8,2)) AS avg_delay_days,
       zones AS active_zones
FROM f
)
UNION ALL BY NAME
SELECT 'report_monthly' AS function, * FROM (
-- Doses and distinct children per calendar month of 2024.
SELECT CAST(date_trunc('month', applied_date) AS DATE) AS period_start,
       strftime(date_trunc('month', applied_date), '%Y-%m') AS period_label,
       count(*) AS doses_applied,
       count(DISTINCT patient_id) AS unique_patients
FROM doses
WHERE applied_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2
)
UNION ALL BY NAME
SELECT 'report_vaccine_share' AS function, * FROM (
-- The eight vaccine names with most doses in 2024 and their share of all 2024 doses.
WITH d AS (
  SELECT * FROM doses WHERE applied_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), g AS (
  SELECT v.name AS vaccine_name, count(*) AS doses_applied, count(DISTINCT d.patient_id) AS unique_patients
  FROM d JOIN vaccines v ON v.id_vaccine = d.vaccine_id
  GROUP BY v.name
), t AS (SELECT count(*) AS n FROM d)
SELECT vaccine_name, doses_applied, unique_patients,
       CAST(CASE WHEN t.n = 0 THEN 0
            ELSE CAST((doses_applied * 20000 + t.n) // (2 * t.n) AS DECIMAL(18,0)) / 100 END AS DECIMAL(8,2)) AS share_percent
FROM g, t
ORDER BY doses_applied DESC, vaccine_name COLLATE "C" ASC
LIMIT 8
)
UNION ALL BY NAME
SELECT 'report_zone_risk' AS function, * FROM (
-- Clinics of 2024 with at least 10 distinct children, tiered by doses.
SELECT clinic_location AS zone_name,
       count(*) AS doses_applied,
       count(DISTINCT patient_id) AS unique_patients,
       CASE WHEN count(*) >= 40 THEN 'high' WHEN count(*) >= 20 THEN 'medium' ELSE 'low' END AS risk_level,
       CASE WHEN count(*) >= 40 THEN 'Alto' WHEN count(*) >= 20 THEN 'Medio' ELSE 'Bajo' END AS risk_label
FROM doses
WHERE applied_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND clinic_location IS NOT NULL AND clinic_location <> ''
GROUP BY clinic_location
HAVING count(DISTINCT patient_id) >= 10
)
UNION ALL BY NAME
SELECT 'patient_vaccine_summary' AS function, * FROM (
-- Every child with the sorted distinct names of the vaccines received.
WITH r AS (
  SELECT d.patient_id, array_to_string(list_sort(list(DISTINCT v.name)), ', ') AS vaccines_applied
  FROM doses d JOIN vaccines v ON v.id_vaccine = d.vaccine_id
  GROUP BY d.patient_id
)
SELECT p.patient_id, concat_ws(' ', p.first_name, p.last_name) AS patient_name, p.birth_date,
       r.vaccines_applied, p.blood_type, p.allergies
FROM patients p LEFT JOIN r ON r.patient_id = p.patient_id
)
UNION ALL BY NAME
SELECT 'vaccine_status' AS function, * FROM (
-- Status of every started pair of a catalogued vaccine.
WITH seq AS (
  SELECT vaccine_id, dose_number, min_interval_days,
         row_number() OVER (PARTITION BY vaccine_id ORDER BY ideal_age_months, id_scheme) AS pos
  FROM schedule_steps
), d AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, vaccine_id ORDER BY applied_date DESC, record_id DESC) AS rk
  FROM doses WHERE patient_id IS NOT NULL AND vaccine_id IS NOT NULL
), p AS (
  SELECT patient_id, vaccine_id, count(*) AS n, max(applied_date) AS last_date,
         max(CASE WHEN rk = 1 THEN worker_id END) AS last_worker_id,
         array_to_string(list_sort(list(DISTINCT CASE WHEN lot_number IS NULL THEN 'N/A' ELSE 'Lote: ' || lot_number END)), '; ') AS lot_notes
  FROM d GROUP BY patient_id, vaccine_id
)
SELECT p.patient_id, p.vaccine_id, v.name AS vaccine_name, p.n AS doses_applied, p.last_date,
       coalesce(CASE WHEN s.worker_id IS NOT NULL THEN concat_ws(' ', s.name, s.lastname) END, '') AS last_worker,
       CASE WHEN seq.pos IS NOT NULL THEN CAST(p.last_date + coalesce(seq.min_interval_days, 0) AS DATE) END AS next_date,
       p.lot_notes
FROM p JOIN vaccines v ON v.id_vaccine = p.vaccine_id
LEFT JOIN seq ON seq.vaccine_id = p.vaccine_id AND seq.pos = p.n + 1
LEFT JOIN staff s ON s.worker_id = p.last_worker_id
)
UNION ALL BY NAME
SELECT 'next_appointments' AS function, * FROM (
-- Unfinished pairs whose next dose falls due on or after 2025-07-01.
WITH seq AS (
  SELECT vaccine_id, dose_number, min_interval_days,
         row_number() OVER (PARTITION BY vaccine_id ORDER BY ideal_age_months, id_scheme) AS pos
  FROM schedule_steps
), p AS (
  SELECT patient_id, vaccine_id, count(*) AS n, max(applied_date) AS last_date
  FROM doses
  WHERE patient_id IN (SELECT patient_id FROM patients) AND vaccine_id IN (SELECT id_vaccine FROM vaccines)
  GROUP BY patient_id, vaccine_id
)
SELECT p.patient_id, concat_ws(' ', pt.first_name, pt.last_name) AS patient_name,
       p.vaccine_id, v.name AS vaccine_name, seq.dose_number AS next_dose,
       CAST(p.last_date + coalesce(seq.min_interval_days, 0) AS DATE) AS appointment_date,
       'Cita programable/existente' AS status
FROM p JOIN seq ON seq.vaccine_id = p.vaccine_id AND seq.pos = p.n + 1
JOIN patients pt ON pt.patient_id = p.patient_id
JOIN vaccines v ON v.id_vaccine = p.vaccine_id
WHERE CAST(p.last_date + coalesce(seq.min_interval_days, 0) AS DATE) >= DATE '2025-07-01'
)
