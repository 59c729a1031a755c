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
