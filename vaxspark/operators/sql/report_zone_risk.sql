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
