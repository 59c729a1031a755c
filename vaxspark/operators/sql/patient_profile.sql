-- One profile per child on 2025-07-01 with the guardian of the lowest link id.
WITH f AS (
  SELECT patient_id, arg_min_null(guardian_id, relation_id) AS guardian_id
  FROM guardianships WHERE patient_id IS NOT NULL GROUP BY patient_id
), m AS (
  SELECT patient_id,
         (year(DATE '2025-07-01') - year(birth_date)) * 12 + (month(DATE '2025-07-01') - month(birth_date))
         - CASE WHEN day(DATE '2025-07-01') < day(birth_date) THEN 1 ELSE 0 END AS months
  FROM patients
)
SELECT p.patient_id, concat_ws(' ', p.first_name, p.last_name) AS full_name, p.birth_date,
       CAST(greatest(m.months, 0) // 12 AS INTEGER) AS age_years,
       CASE WHEN g.guardian_id IS NULL THEN 'Sin tutor' ELSE concat_ws(' ', g.name, g.lastname) END AS guardian,
       CASE WHEN g.guardian_id IS NULL OR g.number IS NULL OR g.number = 0 THEN 'Sin teléfono'
            ELSE CAST(g.number AS VARCHAR) END AS contact,
       p.blood_type,
       CASE WHEN p.allergies IS NULL OR p.allergies = '' THEN 'Ninguna' ELSE p.allergies END AS allergies,
       'bajo' AS risk
FROM patients p JOIN m ON m.patient_id = p.patient_id
LEFT JOIN f ON f.patient_id = p.patient_id
LEFT JOIN guardians g ON g.guardian_id = f.guardian_id
