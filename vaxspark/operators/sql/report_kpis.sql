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
