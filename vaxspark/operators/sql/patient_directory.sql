-- One row per child and guardian link, or one row for a child without links.
SELECT p.patient_id, gs.relation_id, concat_ws(' ', p.first_name, p.last_name) AS full_name, p.birth_date,
       CASE WHEN g.guardian_id IS NULL THEN 'Sin tutor' ELSE concat_ws(' ', g.name, g.lastname) END AS guardian,
       CASE WHEN g.guardian_id IS NULL OR g.number IS NULL OR g.number = 0 THEN 'Sin teléfono'
            ELSE CAST(g.number AS VARCHAR) END AS contact,
       p.blood_type,
       CASE WHEN p.allergies IS NULL OR p.allergies = '' THEN 'Ninguna' ELSE p.allergies END AS allergies,
       'bajo' AS risk
FROM patients p
LEFT JOIN guardianships gs ON gs.patient_id = p.patient_id
LEFT JOIN guardians g ON g.guardian_id = gs.guardian_id
