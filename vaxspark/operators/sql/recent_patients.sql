-- The five newest directory rows with guardian and age on 2025-07-01.
WITH r AS (
  SELECT p.patient_id, p.first_name, p.last_name,
         CASE WHEN g.guardian_id IS NULL THEN 'Sin tutor' ELSE concat_ws(' ', g.name, g.lastname) END AS guardian,
         CAST(greatest((year(DATE '2025-07-01') - year(p.birth_date)) * 12 + (month(DATE '2025-07-01') - month(p.birth_date))
              - CASE WHEN day(DATE '2025-07-01') < day(p.birth_date) THEN 1 ELSE 0 END, 0) // 12 AS INTEGER) AS age_years,
         p.blood_type,
         CASE WHEN p.allergies IS NULL OR p.allergies = '' THEN 'Ninguna' ELSE p.allergies END AS allergies,
         row_number() OVER (ORDER BY p.created_at DESC NULLS FIRST, p.patient_id DESC, gs.relation_id ASC NULLS FIRST) AS rk
  FROM patients p
  LEFT JOIN guardianships gs ON gs.patient_id = p.patient_id
  LEFT JOIN guardians g ON g.guardian_id = gs.guardian_id
)
SELECT CAST(rk AS INTEGER) AS rank, patient_id, first_name, last_name, guardian, age_years, blood_type, allergies
FROM r WHERE rk <= 5
