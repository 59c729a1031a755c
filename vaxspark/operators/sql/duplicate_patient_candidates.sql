-- Children sharing normalised first name, last name and birth date.
WITH n AS (
  SELECT patient_id, birth_date,
         lower(regexp_replace(regexp_replace(first_name,
           '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
           '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS first_name_norm,
         lower(regexp_replace(regexp_replace(last_name,
           '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
           '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS last_name_norm
  FROM patients
)
SELECT first_name_norm, last_name_norm, birth_date, count(*) AS copies,
       list_sort(list(patient_id)) AS patient_ids, min(patient_id) AS kept_patient_id
FROM n GROUP BY 1, 2, 3 HAVING count(*) >= 2
