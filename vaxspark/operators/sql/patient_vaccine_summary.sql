-- Every child with the sorted distinct names of the vaccines received.
WITH r AS (
  SELECT d.patient_id, array_to_string(list_sort(list(DISTINCT v.name)), ', ') AS vaccines_applied
  FROM doses d JOIN vaccines v ON v.id_vaccine = d.vaccine_id
  GROUP BY d.patient_id
)
SELECT p.patient_id, concat_ws(' ', p.first_name, p.last_name) AS patient_name, p.birth_date,
       r.vaccines_applied, p.blood_type, p.allergies
FROM patients p LEFT JOIN r ON r.patient_id = p.patient_id
