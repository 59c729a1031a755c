-- Monthly doses of 2024 for zones with at least 10 distinct children over 2024.
WITH d AS (
  SELECT * FROM doses
  WHERE applied_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND clinic_location IS NOT NULL AND clinic_location <> ''
), z AS (
  SELECT clinic_location FROM d GROUP BY clinic_location HAVING count(DISTINCT patient_id) >= 10
)
SELECT d.clinic_location AS zone_name, CAST(date_trunc('month', applied_date) AS DATE) AS period_start,
       count(*) AS doses_applied, count(DISTINCT patient_id) AS unique_patients
FROM d JOIN z ON z.clinic_location = d.clinic_location
GROUP BY 1, 2
