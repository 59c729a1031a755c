-- Children whose id is the term or whose full name contains it, ignoring case.
SELECT patient_id, first_name || ' ' || last_name AS full_name
FROM patients
WHERE CAST(patient_id AS VARCHAR) = 'hernández'
   OR contains(lower(first_name || ' ' || last_name), 'hernández')
